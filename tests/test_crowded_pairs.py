"""The pair search where many adverts share one price at one place."""

from pyspark.sql import functions as F

from listingflow.operators.duplicates import candidate_pairs


def test_a_crowd_is_spread_over_tasks_without_losing_pairs(spark):
    fact = spark.range(1500).select(
        F.col("id").cast("string").alias("property_code"), F.lit("2026-01-05").cast("date").alias("dlt_scrape_date"),
        F.when(F.col("id") < 1400, 100.0).otherwise(F.col("id")).alias("price"), F.lit(41.0).alias("latitude"), F.lit(2.0).alias("longitude"),
        F.when(F.col("id") % 4 > 0, (F.col("id") % 4).cast("string")).alias("contact_info__microsite_short_name")).checkpoint()
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        tiled = candidate_pairs(fact, tile=100).withColumn("task", F.spark_partition_id())
        by_task = [r["count"] for r in tiled.groupBy("task").count().collect()]
    finally:
        spark.conf.unset(setting)
    pairs = 1400 * 1399 // 2 - 4 * (350 * 349 // 2)
    assert sum(by_task) == pairs and max(by_task) < pairs / 2
    assert tiled.select("first_duplicate", "second_duplicate").distinct().count() == pairs == candidate_pairs(fact).count()
