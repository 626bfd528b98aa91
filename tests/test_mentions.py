"""Mentions follow their issues; the texts are made up for the test."""

from issueshift.operators.mentions import lost_mentions, rewrite_mentions


def test_mentions_follow_their_issues(spark):
    cases = {
        "#5 #4": ("#4 #3", 2),
        "see #005, (#4).": ("see #4, (#3).", 2),
        "#7 is the same": ("#7 is the same", 1),
        "&#5; a#5 é#5 _#5 #5a #5é #5_ #5٣ ##5 #": ("&#5; a#5 é#5 _#5 #5a #5é #5_ #5٣ ##4 #", 1),
        "#9 and #99999999999999999999999 and #5": ("#9 and #99999999999999999999999 and #4", 1),
        "a $1 \\ #4\n#4": ("a $1 \\ #3\n#3", 2),
        "": ("", 0), None: (None, 0), "no mention": ("no mention", 0), "#8": ("#8", 0),
    }
    texts = spark.createDataFrame(list(enumerate(cases)), "id long, text string")
    ids = spark.createDataFrame([(5, 4), (4, 3), (7, 7)], "old_id long, new_id long")
    found = {r["id"]: (r["text"], r["rewritten"]) for r in rewrite_mentions(texts, "id", "text", ids).collect()}
    assert found == dict(enumerate(cases.values()))
    issues = spark.createDataFrame([(i,) for i in (4, 5, 7, 9)], "id long")
    assert [tuple(r) for r in lost_mentions(texts, "id", "text", issues, ids).collect()] == [(4, "#9")]
