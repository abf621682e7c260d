from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, sieve


def test_rows_with_a_partner_are_never_missed_and_few_others_pass(spark):
    rows = spark.range(20_000).withColumn("text", F.lit("x"))
    for keys, held in ((rows.where("id % 7 = 0").select("id"), 2858), (rows.select("id").limit(0), 0)):
        possible, others = sieve.part_rows(rows, keys, "id")
        assert possible.columns == others.columns == rows.columns
        assert possible.join(keys, "id").count() == held and others.join(keys, "id").count() == 0
        assert possible.count() + others.count() == 20_000 and possible.count() <= held * 1.2


def test_texts_without_a_copy_are_not_shuffled(spark):
    """Also where there are too many copies to send them to every task."""
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.expr("concat('text ', id div 2 * 2 + if(id < 1900, id % 2, 0))").alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = exact_dedup.drop_exact_copies(docs)
        assert kept.count() == 1_950
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastNestedLoopJoin") >= 2 and "LeftAnti" in plan and "SortMergeJoin [text_sha256" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
