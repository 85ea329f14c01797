"""Plain SQL statements of what each job returns, for cross-checking with a second engine.

The statements run on DuckDB over the six raw sources registered as views
under their own names. They are written naively (all pairs, OR joins,
NOT IN, windows over whole partitions), independently of the Spark plans,
so that a match checks the rewrites in ``listingflow.operators``. They use
the fixed context of ``listingflow.context.default_context``.
"""

from __future__ import annotations

from listingflow.context import DEFAULT_JOB_ID, DEFAULT_LOADED_AT, DEFAULT_URL_PREFIX

AUDIT = (f"TIMESTAMP '{DEFAULT_LOADED_AT.isoformat(sep=' ')}' AS dbt_loaded_at_utc, "
         f"'{DEFAULT_JOB_ID}' AS dbt_job_id")
UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us({0}) / 86400000000) AS INTEGER))"

# Common table expressions: fact table, memberships, membership status, verdicts.
BASE_CTES = f"""
loads_dated AS (
  SELECT load_id, status AS load_status, {UTC_DATE.format('inserted_at')} AS dlt_scrape_date
  FROM scrape_loads WHERE inserted_at IS NOT NULL),
linked AS (
  SELECT a.*, CAST(a.property_code AS VARCHAR) AS code_text, p._dlt_load_id AS page_load_id,
         l.load_status, l.dlt_scrape_date
  FROM adverts a
  JOIN result_pages p ON a._dlt_parent_id = p._dlt_id
  JOIN loads_dated l ON p._dlt_load_id = l.load_id),
fact AS (
  SELECT code_text AS property_code, dlt_scrape_date, _dlt_id, price, size, rooms, bathrooms,
         price_by_area, latitude, longitude, contact_info__microsite_short_name AS agency,
         municipality, operation
  FROM (SELECT *, row_number() OVER (PARTITION BY dlt_scrape_date, code_text ORDER BY _dlt_id) AS rn
        FROM linked) WHERE rn = 1),
additional_staged AS (
  SELECT DISTINCT CAST(property_code AS VARCHAR) AS property_code,
         CAST(duplicate_group_id AS VARCHAR) AS duplicate_group_id, _dlt_load_id, _dlt_id
  FROM additional_duplicates),
reviewed_staged AS (
  SELECT DISTINCT property_code, duplicate_group_id, _dlt_load_id, _dlt_id FROM upload_duplicates),
memberships AS (
  SELECT lower(sha256(property_code || '_' || duplicate_group_id)) AS ID, * FROM additional_staged
  UNION ALL
  SELECT lower(sha256(property_code || '_' || duplicate_group_id)) AS ID, * FROM reviewed_staged),
spans AS (
  SELECT property_code, min(dlt_scrape_date) AS first_scrape_date,
         max(dlt_scrape_date) AS latest_scrape_date
  FROM fact WHERE property_code IS NOT NULL GROUP BY property_code),
status AS (
  SELECT m.ID, m.property_code AS duplicate_property_code, m.duplicate_group_id,
         coalesce(s.latest_scrape_date = (SELECT max(dlt_scrape_date) FROM fact), false) AS advert_live,
         s.first_scrape_date, s.latest_scrape_date
  FROM memberships m LEFT JOIN spans s ON m.property_code = s.property_code),
verdicts AS (
  SELECT DISTINCT property_code_1, property_code_2, _dlt_load_id, _dlt_id FROM upload_distinct),
canon AS (
  SELECT least(property_code_1, property_code_2) AS first_code,
         greatest(property_code_1, property_code_2) AS second_code, count(*) AS verdict_rows
  FROM verdicts WHERE property_code_1 IS NOT NULL AND property_code_2 IS NOT NULL
  GROUP BY 1, 2),
latest AS (SELECT * FROM fact WHERE dlt_scrape_date = (SELECT max(dlt_scrape_date) FROM fact)),
candidates AS (
  SELECT a.property_code AS first_duplicate, b.property_code AS second_duplicate, a.price,
         coalesce(a.agency, '-') AS first_agency, coalesce(b.agency, '-') AS second_agency,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
  FROM latest a JOIN latest b ON a.property_code < b.property_code
  WHERE a.price = b.price AND coalesce(a.agency, '-') <> coalesce(b.agency, '-')),
matches AS (SELECT * FROM candidates WHERE distance_km < 1.0),
gstats AS (
  SELECT duplicate_group_id, max(duplicate_property_code) AS max_code, count(*) AS total_rows,
         max(CASE WHEN advert_live THEN duplicate_property_code END) AS max_live_code,
         count(*) FILTER (WHERE advert_live) AS live_rows,
         min(first_scrape_date) AS first_date
  FROM status GROUP BY duplicate_group_id),
added AS (
  SELECT f.property_code, f.dlt_scrape_date, f.price, f.size, f.rooms, f.bathrooms, f.price_by_area
  FROM fact f JOIN spans s ON f.property_code = s.property_code
   AND f.dlt_scrape_date = s.first_scrape_date
  WHERE f.dlt_scrape_date <> (SELECT min(dlt_scrape_date) FROM fact)),
removed AS (
  SELECT f.property_code, f.dlt_scrape_date, f.price, f.size, f.rooms, f.bathrooms, f.price_by_area
  FROM fact f JOIN spans s ON f.property_code = s.property_code
   AND f.dlt_scrape_date = s.latest_scrape_date
  WHERE f.dlt_scrape_date <> (SELECT max(dlt_scrape_date) FROM fact)),
daily_joined AS (
  SELECT f.property_code, f.dlt_scrape_date, f._dlt_id, s.duplicate_group_id
  FROM fact f LEFT JOIN status s ON f.property_code = s.duplicate_property_code),
daily AS (
  SELECT property_code, dlt_scrape_date, _dlt_id FROM daily_joined WHERE duplicate_group_id IS NULL
  UNION ALL
  SELECT property_code, dlt_scrape_date, _dlt_id FROM (
    SELECT *, row_number() OVER (PARTITION BY duplicate_group_id, dlt_scrape_date
                                 ORDER BY property_code) AS rn
    FROM daily_joined WHERE duplicate_group_id IS NOT NULL) WHERE rn = 1),
members_distinct AS (
  SELECT DISTINCT property_code, duplicate_group_id FROM memberships
  WHERE property_code IS NOT NULL AND duplicate_group_id IS NOT NULL),
member_spans AS (
  SELECT d.property_code, d.duplicate_group_id, s.first_scrape_date, s.latest_scrape_date
  FROM members_distinct d LEFT JOIN spans s ON d.property_code = s.property_code),
added_corrected AS (
  SELECT f.property_code, f.dlt_scrape_date, f.price, f.size, f.rooms, f.bathrooms,
         f.price_by_area, CAST(NULL AS VARCHAR) AS duplicate_group_id
  FROM added f WHERE f.property_code NOT IN (SELECT property_code FROM members_distinct)
  UNION ALL
  SELECT f.property_code, f.dlt_scrape_date, f.price, f.size, f.rooms, f.bathrooms,
         f.price_by_area, p.duplicate_group_id
  FROM (SELECT duplicate_group_id, min(property_code) AS property_code, min(g_first) AS d FROM (
          SELECT ms.*, min(first_scrape_date) OVER (PARTITION BY duplicate_group_id) AS g_first
          FROM member_spans ms WHERE first_scrape_date IS NOT NULL)
        WHERE first_scrape_date = g_first GROUP BY duplicate_group_id) p
  JOIN fact f ON f.property_code = p.property_code AND f.dlt_scrape_date = p.d
  WHERE p.d <> (SELECT min(dlt_scrape_date) FROM fact)),
removed_corrected AS (
  SELECT f.property_code, f.dlt_scrape_date, f.price, f.size, f.rooms, f.bathrooms,
         f.price_by_area, CAST(NULL AS VARCHAR) AS duplicate_group_id
  FROM removed f WHERE f.property_code NOT IN (SELECT property_code FROM members_distinct)
  UNION ALL
  SELECT f.property_code, f.dlt_scrape_date, f.price, f.size, f.rooms, f.bathrooms,
         f.price_by_area, p.duplicate_group_id
  FROM (SELECT duplicate_group_id, min(property_code) AS property_code, max(g_last) AS d FROM (
          SELECT ms.*, max(latest_scrape_date) OVER (PARTITION BY duplicate_group_id) AS g_last
          FROM member_spans ms WHERE latest_scrape_date IS NOT NULL)
        WHERE latest_scrape_date = g_last GROUP BY duplicate_group_id) p
  JOIN fact f ON f.property_code = p.property_code AND f.dlt_scrape_date = p.d
  WHERE p.d <> (SELECT max(dlt_scrape_date) FROM fact))
"""


def _with(body: str) -> str:
    return f"WITH {BASE_CTES.strip()}\n{body.strip()}\n"


STAGE_LISTINGS_SQL = f"""
SELECT CAST(property_code AS VARCHAR) AS property_code, _dlt_parent_id, _dlt_list_idx, _dlt_id, {AUDIT}
FROM adverts
"""

STAGE_RESULT_PAGES_SQL = f"""
SELECT total, total_pages, actual_page, items_per_page, num_paginations, filter__location_name,
       alert_name, total_applied_filters, lower_range_position, upper_range_position, paginable,
       _dlt_load_id, _dlt_id, {AUDIT}
FROM result_pages
"""

STAGE_SCRAPE_LOADS_SQL = f"""
SELECT load_id, schema_name, status, {UTC_DATE.format('inserted_at')} AS dlt_scrape_date,
       schema_version_hash, {AUDIT}
FROM scrape_loads
"""

STAGE_REVIEWED_DUPLICATES_SQL = _with(f"""
SELECT lower(sha256(property_code || '_' || duplicate_group_id)) AS ID, property_code,
       duplicate_group_id, _dlt_load_id, _dlt_id, {AUDIT}
FROM reviewed_staged""")

STAGE_ADDITIONAL_DUPLICATES_SQL = _with(f"""
SELECT lower(sha256(property_code || '_' || duplicate_group_id)) AS ID, property_code,
       duplicate_group_id, _dlt_load_id, _dlt_id, {AUDIT}
FROM additional_staged""")

STAGE_DISTINCT_VERDICTS_SQL = _with(f"""
SELECT lower(sha256(property_code_1 || '_' || property_code_2)) AS ID, property_code_1,
       property_code_2, _dlt_load_id, _dlt_id, {AUDIT}
FROM verdicts""")

DISTINCT_PAIRS_SQL = STAGE_DISTINCT_VERDICTS_SQL

COMBINE_MEMBERSHIPS_SQL = _with(f"""
SELECT ID, property_code, duplicate_group_id, _dlt_load_id, _dlt_id, {AUDIT} FROM memberships""")

MEMBERSHIPS_DISTINCT_SQL = _with("SELECT * FROM members_distinct")

CANONICAL_VERDICTS_SQL = _with("SELECT first_code, second_code, verdict_rows FROM canon")

LISTING_SNAPSHOTS_SQL = _with(f"SELECT property_code, dlt_scrape_date, _dlt_id, {AUDIT} FROM fact")

DATED_ADVERT_ROWS_SQL = _with("""
SELECT _dlt_id, code_text AS property_code, page_load_id AS _dlt_load_id, load_status, dlt_scrape_date
FROM linked""")

UNDATED_ADVERT_ROWS_SQL = """
SELECT a._dlt_id, CAST(a.property_code AS VARCHAR) AS property_code, a._dlt_parent_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM result_pages p WHERE p._dlt_id = a._dlt_parent_id) THEN 'no_page'
       WHEN NOT EXISTS (SELECT 1 FROM result_pages p JOIN scrape_loads l ON p._dlt_load_id = l.load_id
                        WHERE p._dlt_id = a._dlt_parent_id) THEN 'no_load'
       ELSE 'no_timestamp' END AS reason
FROM adverts a
WHERE NOT EXISTS (SELECT 1 FROM result_pages p JOIN scrape_loads l ON p._dlt_load_id = l.load_id
                  WHERE p._dlt_id = a._dlt_parent_id AND l.inserted_at IS NOT NULL)
"""

LATEST_SNAPSHOT_SQL = _with(f"SELECT property_code, dlt_scrape_date, _dlt_id, {AUDIT} FROM latest")

SNAPSHOT_BOUNDS_SQL = _with("""
SELECT min(dlt_scrape_date) AS baseline_date, max(dlt_scrape_date) AS latest_date,
       count(DISTINCT dlt_scrape_date) AS dates FROM fact""")

LISTINGS_PER_DATE_SQL = _with("SELECT dlt_scrape_date, count(*) AS adverts FROM fact GROUP BY 1")

LISTING_LIFESPANS_SQL = _with("""
SELECT s.property_code, s.first_scrape_date, s.latest_scrape_date, s.dates_seen,
  (SELECT count(DISTINCT d.dlt_scrape_date) FROM fact d
    WHERE d.dlt_scrape_date > s.first_scrape_date AND d.dlt_scrape_date < s.latest_scrape_date
      AND d.dlt_scrape_date NOT IN (SELECT x.dlt_scrape_date FROM fact x
                                    WHERE x.property_code IS NOT DISTINCT FROM s.property_code)
  ) AS dates_missed
FROM (SELECT property_code, min(dlt_scrape_date) AS first_scrape_date,
             max(dlt_scrape_date) AS latest_scrape_date, count(*) AS dates_seen
      FROM fact GROUP BY property_code) s""")

FIRST_SIGHTINGS_SQL = _with("""
SELECT f.property_code, f.dlt_scrape_date, f.price, f.size, f.rooms, f.bathrooms, f.price_by_area
FROM fact f JOIN spans s ON f.property_code = s.property_code AND f.dlt_scrape_date = s.first_scrape_date""")

LAST_SIGHTINGS_SQL = _with("""
SELECT f.property_code, f.dlt_scrape_date, f.price, f.size, f.rooms, f.bathrooms, f.price_by_area
FROM fact f JOIN spans s ON f.property_code = s.property_code AND f.dlt_scrape_date = s.latest_scrape_date""")

PRICE_CHANGES_SQL = _with("""
SELECT property_code, dlt_scrape_date, previous_date, previous_price, price,
       price - previous_price AS price_change,
       CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price * 100 END
         AS price_change_pct
FROM (SELECT property_code, dlt_scrape_date, price,
             lag(dlt_scrape_date) OVER (PARTITION BY property_code ORDER BY dlt_scrape_date)
               AS previous_date,
             lag(price) OVER (PARTITION BY property_code ORDER BY dlt_scrape_date) AS previous_price
      FROM fact WHERE property_code IS NOT NULL AND price IS NOT NULL) s
WHERE previous_price IS NOT NULL AND price <> previous_price""")

LOAD_COVERAGE_SQL = f"""
WITH ids AS (SELECT load_id FROM scrape_loads UNION SELECT _dlt_load_id FROM result_pages)
SELECT ids.load_id, l.load_id IS NOT NULL AS in_load_table, l.status,
       {UTC_DATE.format('l.inserted_at')} AS dlt_scrape_date,
       (SELECT count(*) FROM result_pages p WHERE p._dlt_load_id = ids.load_id) AS pages,
       (SELECT count(*) FROM result_pages p JOIN adverts a ON a._dlt_parent_id = p._dlt_id
         WHERE p._dlt_load_id = ids.load_id) AS advert_rows
FROM ids LEFT JOIN scrape_loads l ON ids.load_id = l.load_id
"""

DUPLICATE_STATUS_SQL = _with(f"""
SELECT ID, duplicate_property_code, duplicate_group_id, advert_live, first_scrape_date,
       latest_scrape_date, {AUDIT} FROM status""")

CANDIDATE_PAIRS_SQL = _with("SELECT * FROM matches")

NEVER_SCRAPED_MEMBERS_SQL = _with("""
SELECT property_code, duplicate_group_id, count(*) AS membership_rows FROM memberships m
WHERE property_code IS NULL OR NOT EXISTS (SELECT 1 FROM fact f WHERE f.property_code = m.property_code)
GROUP BY 1, 2""")

REPEATED_MEMBERSHIPS_SQL = _with("""
SELECT property_code, duplicate_group_id, count(*) AS membership_rows FROM memberships
GROUP BY 1, 2 HAVING count(*) >= 2""")

MULTI_GROUP_CODES_SQL = _with("""
SELECT property_code, count(*) AS groups, list_sort(list(duplicate_group_id)) AS group_ids
FROM members_distinct GROUP BY 1 HAVING count(*) >= 2""")

CONFLICTING_VERDICTS_SQL = _with("""
SELECT DISTINCT c.first_code, c.second_code, x.duplicate_group_id
FROM canon c JOIN memberships x ON x.property_code = c.first_code
JOIN memberships y ON y.property_code = c.second_code AND x.duplicate_group_id = y.duplicate_group_id""")

GROUPED_SNAPSHOTS_SQL = _with("""
SELECT f.property_code, f.dlt_scrape_date, m.duplicate_group_id
FROM fact f LEFT JOIN memberships m ON f.property_code = m.property_code""")

UNIQUE_LISTINGS_DAILY_SQL = _with(f"SELECT *, {AUDIT} FROM daily")

GROUP_LIVE_COUNTS_SQL = _with("""
SELECT duplicate_group_id, max_live_code AS duplicate_property_code, live_rows AS live_listings
FROM gstats WHERE live_rows > 0""")

GROUP_TOTAL_COUNTS_SQL = _with("""
SELECT duplicate_group_id, max_code AS duplicate_property_code, total_rows AS all_time_listings
FROM gstats""")

GROUP_FIRST_SEEN_SQL = _with("""
SELECT duplicate_group_id, first_date AS first_scrape_date, total_rows AS total_duplicate_adverts
FROM gstats WHERE duplicate_group_id IS NOT NULL""")

DAILY_GROUP_REPRESENTATIVES_SQL = _with("""
SELECT m.duplicate_group_id, f.dlt_scrape_date, min(f.property_code) AS representative_code,
       count(DISTINCT f.property_code) AS present_members
FROM fact f JOIN status m ON f.property_code = m.duplicate_property_code
WHERE m.duplicate_group_id IS NOT NULL GROUP BY 1, 2""")

INVENTORY_SIZE_PER_DATE_SQL = _with("""
SELECT a.dlt_scrape_date, a.n AS adverts, coalesce(u.n, 0) AS unique_homes
FROM (SELECT dlt_scrape_date, count(*) AS n FROM fact GROUP BY 1) a
LEFT JOIN (SELECT dlt_scrape_date, count(*) AS n FROM daily GROUP BY 1) u USING (dlt_scrape_date)""")

UNIQUE_LISTINGS_LATEST_CORRECTED_SQL = _with(f"""
SELECT property_code, dlt_scrape_date, _dlt_id, '-' AS duplicate_group_id, 1 AS live_listings,
       1 AS all_time_listings, {AUDIT}
FROM latest WHERE property_code IS NULL
   OR property_code NOT IN (SELECT property_code FROM members_distinct)
UNION ALL
SELECT l.property_code, l.dlt_scrape_date, l._dlt_id, g.duplicate_group_id, g.live, g.total, {AUDIT}
FROM (SELECT duplicate_group_id,
             max(CASE WHEN latest_scrape_date = (SELECT max(dlt_scrape_date) FROM fact)
                      THEN property_code END) AS code,
             count(*) FILTER (WHERE latest_scrape_date = (SELECT max(dlt_scrape_date) FROM fact)) AS live,
             count(*) AS total
      FROM member_spans GROUP BY 1) g
JOIN latest l ON l.property_code = g.code WHERE g.live > 0""")

LISTINGS_ADDED_CORRECTED_SQL = _with(f"""
SELECT property_code, dlt_scrape_date, price, size, rooms, bathrooms, price_by_area, {AUDIT},
       duplicate_group_id, '{DEFAULT_URL_PREFIX}' || property_code || '/' AS lookup_link
FROM added_corrected""")

LISTINGS_REMOVED_CORRECTED_SQL = _with(f"""
SELECT property_code, dlt_scrape_date, price, size, rooms, bathrooms, price_by_area, {AUDIT},
       duplicate_group_id FROM removed_corrected""")

MARKET_FLOW_CORRECTED_SQL = _with(f"""
SELECT d.dlt_scrape_date, coalesce(a.n, 0) AS properties_added, coalesce(r.n, 0) AS properties_removed,
       {AUDIT}
FROM (SELECT DISTINCT dlt_scrape_date FROM fact) d
LEFT JOIN (SELECT dlt_scrape_date, count(*) AS n FROM added_corrected GROUP BY 1) a USING (dlt_scrape_date)
LEFT JOIN (SELECT dlt_scrape_date, count(*) AS n FROM removed_corrected GROUP BY 1) r USING (dlt_scrape_date)
ORDER BY d.dlt_scrape_date DESC""")


def statements() -> dict[str, str]:
    """Job name -> SQL statement, for every job that has one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out


SOURCE_PROFILE_SQL = """
SELECT 'adverts' AS source, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM adverts)) AS repeated_rows,
       count(*) FILTER (WHERE property_code IS NULL) AS null_keys,
       (SELECT count(*) FROM adverts a WHERE NOT EXISTS
          (SELECT 1 FROM result_pages p WHERE p._dlt_id = a._dlt_parent_id)) AS dangling_refs
FROM adverts
UNION ALL
SELECT 'result_pages', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM result_pages)),
       count(*) FILTER (WHERE _dlt_id IS NULL),
       (SELECT count(*) FROM result_pages p WHERE NOT EXISTS
          (SELECT 1 FROM scrape_loads l WHERE l.load_id = p._dlt_load_id))
FROM result_pages
UNION ALL
SELECT 'scrape_loads', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scrape_loads)),
       count(*) FILTER (WHERE load_id IS NULL), 0
FROM scrape_loads
UNION ALL
SELECT 'additional_duplicates', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM additional_duplicates)),
       count(*) FILTER (WHERE property_code IS NULL OR duplicate_group_id IS NULL), 0
FROM additional_duplicates
UNION ALL
SELECT 'upload_duplicates', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM upload_duplicates)),
       count(*) FILTER (WHERE property_code IS NULL OR duplicate_group_id IS NULL), 0
FROM upload_duplicates
UNION ALL
SELECT 'upload_distinct', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM upload_distinct)),
       count(*) FILTER (WHERE property_code_1 IS NULL OR property_code_2 IS NULL), 0
FROM upload_distinct
"""

DOCUMENTED_INVARIANTS_SQL = _with("""
SELECT invariant, violations, violations = 0 AS holds FROM (
  SELECT 'snapshot_code_date' AS invariant,
         (SELECT count(*) FROM fact) - (SELECT count(*) FROM (SELECT DISTINCT dlt_scrape_date,
                                        property_code FROM fact)) AS violations
  UNION ALL
  SELECT 'membership_id', (SELECT count(*) FROM status)
         - (SELECT count(DISTINCT ID) FROM status)
  UNION ALL
  SELECT 'verdict_id', (SELECT count(*) FROM verdicts)
         - (SELECT count(DISTINCT lower(sha256(property_code_1 || '_' || property_code_2))) FROM verdicts))""")
