"""Tests for query plan properties that only matter on a cluster, such as skew handling and shuffles."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lossledger.functions.dates import DateWindow
from lossledger.operators import (
    dating,
    entries,
    legacy,
    pages,
    reconcile,
    skew,
    star,
    warehouse_audit,
)
from lossledger.operators.skew import (
    lookup,
    salted_lookup,
    top_k_per_group,
    with_lag_and_lead,
)
from lossledger.plans import analytics
from lossledger.plans.legacy import incremental_load_csv
from lossledger.plans.sql import statement
from lossledger.sources.archive import Archive
from lossledger.storage import Output, Scratch, checkpoint_root, stage
from tests.support import (
    SAMPLE_TABLES,
    at,
    to_multiset,
    collect_multiset,
    run_duckdb_query,
)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def early_skew_limits(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )


def test_lookup_uses_skew_join_against_aggregated_table(
    spark, early_skew_limits, capsys
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(90_000, numPartitions=8).select("id", key)
    lookup_df = spark.range(1_000).groupBy(key).count()
    assert "skew=true" not in get_final_plan(df.join(lookup_df, "key", "left"), capsys)
    assert "skew=true" in get_final_plan(
        lookup(df, lookup_df, "key").groupBy("key").sum("id", "count"), capsys
    )


def test_link_resolution_and_dating_use_skew_join_for_hot_url(
    spark, early_skew_limits, capsys
):
    url = F.format_string(
        "landing-%d", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    links = spark.range(90_000, numPartitions=8).select(
        F.xxhash64("id"), url.alias("link_original")
    )
    fetches = spark.range(1_000).select(
        url.alias("url"), F.lit(at(0)).alias("fetched_at"), F.lit("").alias("html")
    )
    assert "skew=true" in get_final_plan(
        entries.resolve_links(links, entries.landing_targets(fetches)), capsys
    )
    posts = dating.date_posts(fetches.withColumn("attempt", F.lit(1)), DateWindow())
    link_dates = posts.withColumns(
        {"link_final": F.col("url"), "date_source": F.lit("post")}
    )
    assert "skew=true" in get_final_plan(
        dating.attach_dates(links.toDF("id", "link_final"), link_dates), capsys
    )


def test_salting_distributes_hot_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 100 != 1, F.col("id"))
        .alias("key")
    )
    df = spark.range(60_000, numPartitions=32).select(key)
    lookup_df = spark.range(1_000).select(
        F.col("id").alias("key"), F.lit("found").alias("value")
    )
    joined = salted_lookup(
        df, lookup_df, "key", df.groupBy("key").agg(F.count("*").alias("rows"))
    )
    assert collect_multiset(joined) == collect_multiset(
        df.join(lookup_df, "key", "left")
    )
    assert (
        max(collect_multiset(joined.select(F.spark_partition_id(), "value")).values())
        < 60_000 / 12
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hot_model_and_large_file_do_not_skew_partitions(
    spark, configure, broadcast_limit
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    ids = spark.range(32_000, numPartitions=32)
    facts = ids.select(
        F.when(F.col("id") % 2 == 0, 7).cast("long").alias("equipment_type")
    )
    models = spark.range(100).select(
        "id", F.format_string("T-%d", "id").alias("series_number")
    )
    header = ",".join(legacy.HEADER_NAMES.values())
    record = ",".join(legacy.HEADER_NAMES)
    line = F.when(F.col("id") == 0, header).otherwise(record)
    file_name = F.when(F.col("id") < 31_999, "huge.csv").otherwise("headless.csv")
    lines = ids.select(file_name, F.col("id").cast("int"), line).toDF(
        "file_name", "line_no", "line"
    )
    for joined, column, expected in (
        (star.with_model(facts, models), "model", {("T-7",): 16_000, (None,): 16_000}),
        (legacy.parse_lines(lines), "status", {("ok",): 31_998, ("bad_header",): 1}),
    ):
        assert collect_multiset(joined.select(column)) == expected
        assert (
            max(
                collect_multiset(joined.select(F.spark_partition_id(), column)).values()
            )
            < 32_000 / 5
        )


@pytest.fixture
def plain_shuffles(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})


def largest_partition_share(df, *columns):
    row_counts = collect_multiset(df.select(F.spark_partition_id(), *columns))
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_on_composite_hot_key_matches_plain_join(
    spark, plain_shuffles, how
):
    keys = "if(id % 2 = 0, 0, id % 50) AS a", "if(id % 4 = 0, NULL, 'x') AS b"
    df = spark.range(32_000, numPartitions=16).selectExpr(*keys)
    lookup_df = spark.range(1, 7).selectExpr(*keys, "id")
    joined = skew.broadcast_or_salt(df, lookup_df, ("a", "b"), how)
    assert collect_multiset(joined) == collect_multiset(
        df.join(lookup_df, ["a", "b"], how)
    )
    assert largest_partition_share(joined.where("a = 0"), *joined.columns) < 0.3


def test_large_load_distributes_hot_side_model_and_link_keys(
    spark, archive, plain_shuffles
):
    join = skew.choose_join_strategy(skew.ROWS_PER_TASK + 1)
    hot_key = F.when(F.col("id") >= 0, "hot")
    key_columns = "country", "link_original", "link_final"
    df = spark.range(16_000, numPartitions=32).withColumns(
        dict.fromkeys(key_columns, hot_key)
    )
    dim_df = spark.range(1).select("id", hot_key.alias("name"))
    dates = dim_df.withColumns(
        dict.fromkeys(
            ("link_final", "date_source", "recognized_text", "event_date"), hot_key
        )
    )
    facts = df.select((F.col("id") / 16_000).cast("long").alias("equipment_type"))
    for joined, column in (
        (reconcile.with_side_id(df, dim_df.toDF("id", "full_name"), join), "side_id"),
        (
            entries.resolve_links(
                df, dim_df.select("name", "name").toDF("url", "target"), join=join
            ),
            "link_final",
        ),
        (
            dating.attach_dates(df, dates.withColumnRenamed("id", "attempt"), join),
            "event_date",
        ),
        (
            warehouse_audit.remap_duplicate_models(
                facts, dim_df.withColumn("survivor_id", F.lit(5))
            ),
            "equipment_type",
        ),
    ):
        assert largest_partition_share(joined, column) < 0.2


@pytest.mark.parametrize("load", [incremental_load_csv])
def test_load_with_salted_joins_matches_reference_sql(
    spark, data_dir, configure, monkeypatch, load
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    source = str(data_dir / "sf0.001")
    _, expected = run_duckdb_query(statement(load.__name__), source)
    assert expected and collect_multiset(load(spark, source)) == expected


@pytest.mark.parametrize(
    ("sieve_words", "most_shuffled"), [(skew.SIEVE_WORDS, 300), (1, 20_000)]
)
def test_full_rows_are_shuffled_only_for_new_entries(
    spark, plain_shuffles, monkeypatch, sieve_words, most_shuffled
):
    shuffled_counts = []

    def counting_lookup(df, *args):
        shuffled_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(skew, "SIEVE_WORDS", sieve_words)
    monkeypatch.setattr(reconcile, "lookup", counting_lookup)
    columns = (
        "nullif(id % 5000, 0) AS entry_key",
        "id div 10000 AS page_id",
        "-(id div 10000) AS fetched_at",
    )
    listed_df = spark.range(20_000).selectExpr("id", *columns)
    logged_df = spark.range(101, 9_000).toDF("entry_key")
    with Scratch(spark, "sightings") as scratch:
        new_df = reconcile.filter_new_entries(listed_df, logged_df, scratch)
        assert collect_multiset(new_df, "id") == to_multiset(
            [start + key] for start in (10_000, 15_000) for key in range(1, 101)
        )
    assert 200 <= sum(shuffled_counts) <= most_shuffled


def test_pages_are_parsed_once_in_jvm_without_shuffle(spark, archive, capsys):
    links = pages.extract_listed_links(
        Archive(spark, archive(**SAMPLE_TABLES)).table("listing_pages")
    )
    plan = get_final_plan(
        links.select("page_id", "country", "category", "model", "action"), capsys
    )
    assert plan.count("(?<tag>h3|ul)") == 1
    assert not re.search("Exchange|Python|InArrow|InPandas", plan)
    assert "ReadSchema: struct<page_id:bigint,html:string>" in plan


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("10m", 0), ("-1", 2)])
def test_links_are_shuffled_only_for_non_broadcast_joins(
    spark, data_dir, configure, capsys, broadcast_limit, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    read_table = Archive(spark, str(data_dir / "sf0.001")).table
    links = entries.correct(
        pages.extract_links_and_errors(read_table("listing_pages")),
        read_table("correction_rules"),
    )
    plan = get_final_plan(
        entries.resolve_entries(
            links, entries.landing_targets(read_table("landing_pages"))
        ),
        capsys,
    )
    # The links are the left side of every join, so the plan lists their operators first, ending at their FileScan.
    assert plan[: plan.index("FileScan")].count("Exchange") == shuffles
    assert plan.count("ReadSchema: struct<page_id") == 1 and "Window" not in plan


def test_log_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    plan = get_final_plan(
        analytics.daily_loss_series(spark, str(data_dir / "sf0.001")), capsys
    )
    assert "GreaterThanOrEqual(event_date,2022-02-24)" in plan
    assert "ReadSchema: struct<impacted_side_id:bigint,event_date:date>" in plan


def test_lag_lead_and_top_k_match_plain_sort(spark):
    rng = random.Random(10)
    rows = [
        (rng.choice("aaab"), at(rng.randrange(-300, 300) / 7), serial)
        for serial in range(600)
    ]
    rows.append(("c", at(0), 0))
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, serial int")
    expected = []
    for key in "abc":
        ordered = [None, *sorted(row[1:] for row in rows if row[0] == key), None]
        expected += [
            (key, *ordered[n], n, ordered[n - 1], ordered[n + 1])
            for n in range(1, len(ordered) - 1)
        ]
    assert collect_multiset(
        with_lag_and_lead(df, ["key"], "time", ["serial"])
    ) == to_multiset(expected)
    top_k_df = top_k_per_group(df, ["key"], ["time", "serial"], 3)
    assert collect_multiset(top_k_df) == to_multiset(
        row[:4] for row in expected if row[3] <= 3
    )


def test_stage_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_preserves_previous_output(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.table("numbers", spark.range(3))
    with pytest.raises(Exception, match="planned failure"):
        output.table(
            "numbers", spark.range(5).where(F.isnull(F.raise_error("planned failure")))
        )
    assert spark.read.parquet(f"{tmp_path}/numbers.parquet").count() == 3
