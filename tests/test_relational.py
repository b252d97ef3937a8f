"""General operators on small hand-made tables."""

from __future__ import annotations


def test_orphan_counts_count_null_and_repeated_keys(spark):
    from wardflow.operators.quality import orphan_counts

    fact = spark.createDataFrame([(1, 10), (2, 10), (2, 20), (None, None)], "org_key bigint, service_key bigint")
    orgs = spark.createDataFrame([(1,), (1,)], "org_key bigint")
    services = spark.createDataFrame([(10,), (20,)], "service_key bigint")
    got = {r.relation: r.mismatched_count for r in orphan_counts([
        ("f", "org_key -> organisations", fact, "org_key", orgs),
        ("f", "service_key -> services", fact, "service_key", services),
    ]).collect()}
    assert got == {"org_key -> organisations": 3, "service_key -> services": 1}
