"""Clusters of ids that share buckets."""

from patrolstat.llm.links import clusters, spokes


def test_crowds_that_share_many_buckets_have_about_one_link_per_id(spark):
    """3,000 ids in 8 of 240 buckets each are one cluster; the ids 5000 to 5003 are two others, and 6000 is alone."""
    rows = [(i, f"{k}-{(i * 7919 + k * i * i) % 1009 % 30}") for i in range(3000) for k in range(8)]
    rows += [(5000, "a"), (5001, "a"), (5002, "b"), (5003, "b"), (5003, "b"), (6000, "c")]
    members = spark.createDataFrame(rows, "id long, bucket string")
    assert spokes(members).count() < 2 * 3000
    found = {r["id"]: r["cluster"] for r in clusters(members).collect()}
    assert found == dict.fromkeys(range(3000), 0) | {5000: 5000, 5001: 5000, 5002: 5002, 5003: 5002}
