from collections import Counter

from ledgersift.llm.sampling import bounded_sample


def test_sample_is_bounded_per_group_deduplicated_and_order_independent(spark):
    df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'few' WHEN id < 2500 THEN 'many' END AS kind"
    )
    sample = sorted(bounded_sample(df, 100, per="kind").collect())
    sizes = Counter(row.kind for row in set(sample))
    assert (
        sizes.keys() == {"few", "many"}
        and sizes["few"] == 7
        and 90 <= sizes["many"] <= 100
    )
    assert (
        sorted(bounded_sample(df.union(df).repartition(5), 100, per="kind").collect())
        == sample
    )
