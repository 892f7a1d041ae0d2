"""Compare the as-built parts of finished batches with their product specifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.columns import all_not_null
from plantlytics.operators.joins import fan_out_join, union_all
from plantlytics.plans.production.structure import (
    build_bom_links,
    build_workflow_input_links,
)
from plantlytics.sources.tables import Source, read_table


def as_built_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the parts that each finished batch consumed with those expected for its product.

    Expected parts come from the product's bill of materials and workflow operations. A part is
    UNLISTED if consumed but not expected, and NOT_RECORDED if expected but no consumed batch is
    recorded, which breaks recall traceability. Only direct parts and uses count, each once.
    """
    batches, goods = (read_table(spark, source, name) for name in ("batches", "goods"))
    finished_batches = (
        batches.filter(F.col("production_batch") & all_not_null("finished_at"))
        .selectExpr("id AS batch_id", "goods_id", "used_batches")
        .join(goods.selectExpr("id AS goods_id", "workflow_id"), "goods_id")
    )

    def join_expected_parts(links: DataFrame, join_key: str) -> DataFrame:
        parts = links.toDF("part_goods_id", join_key)
        return fan_out_join(finished_batches.drop("used_batches"), parts, [join_key])

    used_ids = F.array_distinct(
        F.expr("filter(used_batches, used -> NOT used.deleted).used_batch_id")
    )
    consumed_batches = finished_batches.select(
        "batch_id", "goods_id", F.explode(used_ids).alias("id")
    )
    parts_by_kind = {
        "bom": join_expected_parts(build_bom_links(goods).distinct(), "goods_id"),
        "operation": join_expected_parts(
            build_workflow_input_links(goods), "workflow_id"
        ),
        "use": consumed_batches.join(
            batches.selectExpr("id", "goods_id AS part_goods_id"), "id"
        ),
    }
    status = (
        F.when(F.expr("NOT in_bom AND NOT in_operations"), "UNLISTED")
        .when(F.col("used_batch_count") == 0, "NOT_RECORDED")
        .otherwise("OK")
    )
    return (
        union_all(
            *(df.withColumn("kind", F.lit(kind)) for kind, df in parts_by_kind.items())
        )
        .filter(all_not_null("part_goods_id"))
        .groupBy("batch_id", "part_goods_id", "goods_id")
        .agg(
            F.expr("bool_or(kind = 'bom') AS in_bom"),
            F.expr("bool_or(kind = 'operation') AS in_operations"),
            F.expr("count_if(kind = 'use') AS used_batch_count"),
        )
        .withColumn("status", status)
    )
