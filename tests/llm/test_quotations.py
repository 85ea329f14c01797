"""Threads from quotes at several levels; the messages are made up for the test."""

from listingflow.llm import quotations


def test_messages_follow_what_they_quote(spark):
    rows = [  # scope, place, text, then the expected text, reply_to, thread, position
        (1, 1, "Shall we meet?\n\nBring the  map.", "Shall we meet?\n\nBring the  map.", None, 1, 1),
        (1, 2, "Other matter", "Other matter", None, 2, 1),
        (1, 3, "Yes.\n> bring the map.\n", "Yes.", 1, 1, 2),
        (1, 4, "> Yes.\n> > Bring\n>> the map.\n\nGood", "Good", 3, 1, 3),
        (1, 5, "> nobody wrote this\nwhat?", "what?", None, 5, 1),
        (1, 6, "> > Other matter\nlate", "late", 2, 2, 2),
        (2, 7, "> Other matter", "", None, 7, 1),
        (2, 8, None, None, None, 8, 1),
        (2, 9, "", "", None, 9, 1),
        (None, 1, "> x", "", None, 1, 1),
    ]
    docs = spark.createDataFrame([(*r[:3], "kept") for r in rows], "conv_id int, turn int, text string, thread string")
    got = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.position) for r in quotations.rebuild(docs).collect()}
    assert got == {r[:2]: r[3:] for r in rows}
    twice = quotations.rebuild(docs.unionByName(docs)).collect()
    assert len(twice) == 2 * len(rows)
    assert quotations.rebuild(docs.where("false")).count() == 0
