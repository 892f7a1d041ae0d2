"""Source adapter for running jobs directly on the ERP's normalised relations.

``ErpSource`` denormalises the ERP's 35 relations into the twelve input tables. Child rows are
nested as arrays on their parents, and similar relations are unioned with a ``kind`` discriminator.
Each array holds only one record's children, such as an order's items, so its size is bounded by
that row of the input table.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.operators.joins import union_all
from plantlytics.sources.folders import Folder
from plantlytics.sources.relations import RELATIONS
from plantlytics.sources.schemas import SCHEMAS
from plantlytics.sources.tables import InputError, Location, table_path

_NAMED_ENTRY_FIELDS = ("id", "name")
_CODE_LISTS = {
    "COST_CENTER": ("cost_centers", (*_NAMED_ENTRY_FIELDS, "code")),
    "ACCOUNT": (
        "accounts",
        (*_NAMED_ENTRY_FIELDS, "number AS code", "free_attributes"),
    ),
    "DOCUMENT_TYPE": ("accounting_document_types", _NAMED_ENTRY_FIELDS),
    "STAGE_GROUP": ("stage_groups", _NAMED_ENTRY_FIELDS),
    "STAGE": ("stages", ("id", "shortcut AS code", "stage_group_id AS parent_id")),
}
_RATE_FIELDS = ("valid_from", "valid_to", "imported_rate", "fixed_rate")
_STEP_FIELDS = ("type", "started_at", "finished_at", "created_at", "updated_at")
_PAY_FIELDS = (
    "name_in_contract",
    "wage",
    "wage_variable_component1",
    "wage_variable_component2",
)


class ErpSource(Mapping[str, DataFrame]):
    """An ERP-backed source for any job. ``read`` loads a relation by name, like ``spark.table``.

    Only the relations a job's tables depend on are read; a missing relation or column raises
    ``InputError``. ERP IDs are preserved, so in a table with a ``kind`` they are unique only within
    each kind.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read_unchecked = read
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "code_lists": self._code_lists,
            "people": self._people,
            "attendance_records": lambda: self._read("attendance_records"),
            "work_records": self._work_records,
            "process_executions": self._process_executions,
            "accounting_documents": self._accounting_documents,
            "accounting_moves": lambda: self._read("accounting_moves_v"),
            "goods": self._goods,
            "sales_orders": self._sales_orders,
            "batches": self._batches,
            "supply_demand_matches": lambda: self._read("supply_demand_matches"),
            "stock_moves": self._stock_moves,
        }

    @staticmethod
    def in_folder(spark: SparkSession, folder: Location) -> "ErpFolder":
        """Create a source from relations stored in a folder as ``<relation>.parquet``."""
        return ErpFolder(spark, folder)

    def __getitem__(self, table: str) -> DataFrame:
        typed_columns = (
            F.col(name).cast(data_type) for name, data_type in SCHEMAS[table].items()
        )
        return self._builders[table]().select(*typed_columns)

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def export(self, folder: Location) -> None:
        """Export the input tables to a source folder so that multiple jobs share one ERP read.

        Existing tables are skipped, so an interrupted export can be resumed.
        """
        for name, table in self.items():
            target = Folder(table.sparkSession, table_path(folder, name))
            if not target.exists():
                with target.publishing() as staging:
                    table.write.parquet(staging.path)

    def _read(self, relation: str) -> DataFrame:
        try:
            df = self._read_unchecked(relation)
        except (KeyError, AnalysisException) as error:
            raise InputError(f"the relation {relation} is missing") from error
        # Fail early, since a union of similar relations would fill a missing column with nulls.
        if missing_columns := [
            name for name in RELATIONS[relation] if name not in df.columns
        ]:
            raise InputError(
                f"the relation {relation} lacks {', '.join(missing_columns)}"
            )
        return df

    def _code_lists(self) -> DataFrame:
        code_lists = (
            self._read(relation).selectExpr(f"'{kind}' AS kind", *columns)
            for kind, (relation, columns) in _CODE_LISTS.items()
        )
        # Preserve IDs when present: a code with multiple labels resolves to the lowest ID.
        labels = self._read("enum_values")
        if "id" not in labels.columns:
            labels = labels.withColumn("id", F.xxhash64("code", "label"))
        labels = labels.selectExpr(
            "upper(enum_id) AS kind", "id", "code", "label AS name"
        )
        rates = self._read("currency_rates").selectExpr(
            "'RATE' kind", "currency_id code", *_RATE_FIELDS
        )
        return union_all(
            *code_lists,
            labels,
            rates.withColumn("id", F.xxhash64("code", *_RATE_FIELDS)),
        )

    def _people(self) -> DataFrame:
        positions = self._read("person_contract_job_positions").selectExpr(
            "person_contract_id", "job_position_id AS id"
        )
        positions = positions.join(self._read("job_positions"), "id")
        contracts = _with_child_arrays(
            self._read("person_contracts"),
            job_positions=_collect_children(
                positions, "person_contract_id", "id", "name", *_PAY_FIELDS
            ),
        )
        contract_fields = ("id", "valid_from", "valid_to", "deleted", "job_positions")
        return _with_child_arrays(
            self._read("people"),
            contracts=_collect_children(contracts, "person_id", *contract_fields),
        )

    def _work_records(self) -> DataFrame:
        def read_records(kind: str, relation: str, **aliases: str) -> DataFrame:
            df = self._read(relation).withColumns(
                {alias: F.col(column) for alias, column in aliases.items()}
            )
            schema_columns = [
                name for name in df.columns if name in SCHEMAS["work_records"]
            ]
            return df.select(*schema_columns).withColumn("kind", F.lit(kind))

        return union_all(
            read_records(
                "WORK",
                "work_records",
                operation_id="workflow_operation_id",
                standard_minutes="effectiveness_standard_time_minutes",
            ),
            read_records(
                "EVIDENCE",
                "batch_work_evidence",
                quantity="count",
                standard_minutes="standard_time_minutes",
            ),
            read_records("ACTIVITY", "activities"),
        )

    def _process_executions(self) -> DataFrame:
        steps = self._looked_up(
            self._read("process_step_executions"),
            "process_step_definitions",
            "process_step_definition_id",
            "type",
        )
        return _with_child_arrays(
            self._read("process_executions"),
            steps=_collect_children(steps, "process_execution_id", *_STEP_FIELDS),
        )

    def _accounting_documents(self) -> DataFrame:
        documents = self._read("accounting_documents")
        documents = self._looked_up(
            documents, "addresses", "address_id", "name address_name", "company_id"
        )
        return self._looked_up(
            documents, "companies", "company_id", "name company_name"
        )

    def _goods(self) -> DataFrame:
        goods = self._read("goods")
        parts = self._read("bill_of_material_items")
        components = self._read("operation_bill_of_material_items")
        operations = _with_child_arrays(
            self._read("workflow_operations"),
            component_ids=_collect_children(
                components, "workflow_operation_id", "goods_id"
            ),
        )
        # All goods in a workflow share its operations, so store them on one representative product.
        representative_goods = goods.groupBy("workflow_id").agg(
            F.min("id").alias("lister")
        )
        return _with_child_arrays(
            goods,
            bom=_collect_children(parts, "goods_id", "part_goods_id", "ignored"),
            operations=_collect_children(
                operations.join(representative_goods, "workflow_id"),
                "lister",
                "id",
                "deleted",
                "component_ids",
            ),
        )

    def _sales_orders(self) -> DataFrame:
        items = _collect_children(
            self._read("sales_order_items"), "sales_order_id", "id", "deleted"
        )
        return _with_child_arrays(self._read("sales_orders"), order_items=items)

    def _batches(self) -> DataFrame:
        used_batches, repairs, serial_numbers = map(
            self._read,
            ("used_batches_evidence", "batch_repairs_evidence", "batch_serial_numbers"),
        )
        return _with_child_arrays(
            self._read("batches"),
            used_batches=_collect_children(
                used_batches, "using_batch_id", "used_batch_id", "deleted"
            ),
            repair_batch_ids=_collect_children(repairs, "batch_id", "repair_batch_id"),
            serial_numbers=_collect_children(
                serial_numbers, "batch_id", "id", "serial_number"
            ),
        )

    def _stock_moves(self) -> DataFrame:
        moves = self._read("stock_moves")
        return self._looked_up(
            moves, "stock_documents", "stock_document_id", "type document_type"
        )

    def _looked_up(
        self, df: DataFrame, relation: str, join_key: str, *columns: str
    ) -> DataFrame:
        lookup_df = self._read(relation).selectExpr(f"id AS {join_key}", *columns)
        return df.drop(*lookup_df.columns[1:]).join(lookup_df, join_key, "left")


class ErpFolder(ErpSource):
    """ERP relations stored as Parquet, so changes can be detected from file metadata alone."""

    def __init__(self, spark: SparkSession, folder: Location):
        super().__init__(
            cache(lambda relation: spark.read.parquet(table_path(folder, relation)))
        )
        self._folder = folder

    def paths(self, table: str) -> list[str]:
        """Return the paths of the relations that ``table`` is built from."""
        relations = set()

        def read_and_track(relation: str) -> DataFrame:
            relations.add(relation)
            return self._read_unchecked(relation)

        ErpSource(read_and_track)._builders[table]()
        return [table_path(self._folder, relation) for relation in sorted(relations)]


def _collect_children(children: DataFrame, parent_key: str, *fields: str) -> DataFrame:
    """Group children by parent into ``(id, lines)``, using structs if there are multiple fields."""
    element = F.struct(*fields) if len(fields) > 1 else fields[0]
    children_with_parent = children.filter(F.col(parent_key).isNotNull())
    return (
        children_with_parent.groupBy(parent_key)
        .agg(F.collect_list(element))
        .toDF("id", "lines")
    )


def _with_child_arrays(parents: DataFrame, **child_arrays: DataFrame) -> DataFrame:
    for name, children in child_arrays.items():
        parents = parents.drop(name).join(children.toDF("id", name), "id", "left")
    return parents
