"""Impact analysis for trust outages, component failures and incorrect query results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import PRIMARY_KDC
from realmscope.operators.dominators import find_dominator_edges
from realmscope.operators.graphs import shortest_paths_with_sink_pruning
from realmscope.operators.timelines import asof_join
from realmscope.plans.identity import get_enabled_trusts
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir, materialize


def _overwrite_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trust_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic that losing each individual trust would cut off or force onto a longer path.

    Traffic is the service tickets granted between two connected realms. A realm pair counts toward
    every trust it depends on. Trusts with no dependent traffic are reported with zero counts.
    """
    ensure_checkpoint_dir(spark)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    principal_dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    pair_keys = ["source", "target"]
    trust_keys = ["src", "dst"]
    is_cut = F.col("cuts")
    traffic = materialize(
        messages.filter((F.col("msg_type") == "TGS_REP") & F.col("error_code").isNull())
        .filter(F.col("principal").contains("@") & F.col("service").contains("@"))
        .withColumn("source", F.substring_index("principal", "@", -1))
        .withColumn("target", F.substring_index("service", "@", -1))
        .filter(F.col("source") != F.col("target"))
        .groupBy(*pair_keys, "principal")
        .agg(F.count_distinct("message_id").alias("tickets"))
    )
    trusts = get_enabled_trusts(principal_dump)
    dominator_edges = materialize(find_dominator_edges(traffic, trusts))
    pair_counts = dominator_edges.groupBy(trust_keys).agg(
        F.count_if(is_cut).alias("pairs_cut"),
        F.count_if(~is_cut).alias("pairs_detoured"),
    )
    lost_traffic = (
        traffic.join(dominator_edges.filter(is_cut), pair_keys)
        .groupBy(trust_keys)
        .agg(
            F.sum("tickets").alias("tickets_cut"),
            F.count_distinct("principal").alias("principals_cut"),
        )
    )
    return (
        trusts.select(trust_keys)
        .join(pair_counts, trust_keys, "left")
        .join(lost_traffic, trust_keys, "left")
        .fillna(0)
        .withColumnsRenamed({"src": "from_realm", "dst": "to_realm"})
    )


def drill_blast_radius(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the principals affected by each component's failure, with hop counts, for a fault drill.

    A granted access implies that the client depends on the service, and that the service belongs to
    the responding component. Services can also be clients, so failures propagate transitively.
    Writes the ``dependencies`` graph, and ``hit_principals`` partitioned by component.
    """
    out_dir = get_job_dir(spark, "drill_blast_radius", out_dir)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    principal_dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    accesses = materialize(
        messages.filter((F.col("msg_type") == "AP_REP") & F.col("error_code").isNull())
        .select("principal", "service", F.col("server").alias("component"))
        .dropna()
        .distinct()
    )
    dependencies = _overwrite_and_reload(
        accesses.drop("component").distinct(), f"{out_dir}/dependencies"
    )
    impact_edges = dependencies.select("service", "principal", F.lit(1)).toDF(
        "src", "dst", "cost"
    )
    seed_nodes = accesses.select("component", "service", F.lit(0)).toDF(
        "component", "node", "cost"
    )
    tenants = principal_dump.filter(F.col("kdc") == PRIMARY_KDC).select(
        "principal", "tenant"
    )
    affected_principals = materialize(
        shortest_paths_with_sink_pruning(seed_nodes.distinct(), impact_edges)
        .withColumnRenamed("node", "principal")
        .join(tenants, "principal", "left")
        .select(
            "component", "principal", F.col("cost").cast("int").alias("hops"), "tenant"
        )
        .fillna({"tenant": "unassigned"})
    )
    writer = affected_principals.hint("rebalance", "component").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(
        f"{out_dir}/hit_principals", mode="overwrite", partitionBy="component"
    )
    return affected_principals


def _find_suspect_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs whose result row count is not the majority value for their group.

    Runs are grouped by SQL text and input snapshot. If a group has no strict majority, all of its
    runs are returned.
    """
    group_keys = ["statement", "input_snapshot"]
    results = materialize(
        runs.filter(F.col("run_state") == "SUCCEEDED")
        .dropna(subset=["sql_text", "input_snapshot", "result_rows"])
        .withColumn("statement", F.unhex(F.sha2("sql_text", 256)))
        .select(*group_keys, "result_rows", "run_id")
    )
    run_count = F.col("count")
    majority_result = F.when(
        2 * F.max(run_count) > F.sum(run_count), F.max_by("result_rows", run_count)
    )
    # Rebalancing reshuffles the aggregate, so AQE can split the join on a skewed statement.
    inconsistent_groups = (
        results.groupBy(*group_keys, "result_rows")
        .count()
        .groupBy(*group_keys)
        .agg(majority_result.alias("majority"), F.count("*").alias("opinions"))
        .filter(F.col("opinions") > 1)
        .hint("rebalance")
    )
    is_suspect = ~F.equal_null("result_rows", "majority")
    return (
        results.join(inconsistent_groups.hint("merge"), group_keys)
        .filter(is_suspect)
        .select("run_id")
    )


def wrong_result_rerun_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the runs that must be rerun because they produced or depend on a suspect query result.

    A released exclusive lock counts as a write, and every acquired lock as a read of the latest
    preceding write. Suspect runs have 0 ``hops``; each downstream run records the nearest suspect
    run as its origin. Writes the ``lineage`` of all runs, the ``reruns``, and the
    ``tainted_resources`` last written by a run in ``reruns``. Overwrites any previous plan.
    """
    out_dir = get_job_dir(spark, "wrong_result_rerun_plan", out_dir)
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")
    locks = spark.read.parquet(f"{data_dir}/lock_requests.parquet")

    run_id = F.col("run_id")
    acquired_at = F.col("acquired_at")
    is_write = (F.col("lock_mode") == "EXCLUSIVE") & (
        acquired_at < F.col("released_at")
    )
    writes = locks.filter(is_write).select("resource", "released_at", "lock_id", run_id)
    reads = locks.select("resource", acquired_at, run_id.alias("reader")).dropna()
    lineage = asof_join(reads, writes, ["resource"], "acquired_at", "released_at")
    lineage = (
        lineage.select("reader", run_id.alias("writer"), "resource").dropna().distinct()
    )
    lineage = _overwrite_and_reload(lineage, f"{out_dir}/lineage")

    lineage_edges = lineage.filter(F.col("writer") != F.col("reader")).select(
        "writer", "reader", F.lit(1)
    )
    suspect_runs = (
        _find_suspect_runs(runs)
        .select(run_id, run_id, F.lit(0))
        .toDF("node", "via", "cost")
    )
    table_counts = writes.groupBy(run_id).agg(
        F.count_distinct("resource").alias("tables_written")
    )
    reruns = (
        shortest_paths_with_sink_pruning(
            materialize(suspect_runs),
            materialize(lineage_edges.distinct().toDF("src", "dst", "cost")),
        )
        .select("node", F.col("cost").cast("int"), "via")
        .toDF("run_id", "hops", "origin_run_id")
        .join(table_counts.hint("merge"), "run_id", "left")
        .fillna({"tables_written": 0})
        .join(runs.select(run_id, "principal").hint("merge"), "run_id", "left")
    )
    reruns = _overwrite_and_reload(reruns, f"{out_dir}/reruns")

    last_write = F.max(F.struct("released_at", "lock_id", run_id)).alias("last")
    tainted_resources = (
        writes.groupBy("resource")
        .agg(last_write)
        .select(
            "resource", "last.run_id", F.col("last.released_at").alias("written_at")
        )
        .join(reruns.select(run_id, "hops", "origin_run_id").hint("merge"), "run_id")
    )
    _overwrite_and_reload(tainted_resources, f"{out_dir}/tainted_resources")
    return reruns
