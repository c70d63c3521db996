"""Helpers for counting scanned and shuffled rows from executed plan metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter


def get_executed_plan_nodes(df: DataFrame) -> list[JavaObject]:
    """Execute ``df`` and return the nodes of its executed physical plan."""

    def flatten_plan(node: JavaObject) -> list[JavaObject]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = node.children()
        return [
            node,
            *(
                n
                for i in range(children.size())
                for n in flatten_plan(children.apply(i))
            ),
        ]

    query_execution = df._jdf.queryExecution()
    query_execution.toRdd().count()
    return flatten_plan(query_execution.executedPlan())


def count_shuffled_rows(plan_nodes: list[JavaObject]) -> int:
    exchanges = (node for node in plan_nodes if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def count_scanned_rows(plan_nodes: list[JavaObject], dir_name: str) -> int:
    """Return the number of rows scanned from Parquet files under a directory named ``dir_name``."""
    scans = (node for node in plan_nodes if node.nodeName().startswith("Scan parquet"))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if f"/{dir_name}/" in scan.relation().location().rootPaths().toString()
    )


@contextmanager
def steps_of_writes() -> Iterator[list[JavaObject]]:
    """Capture the executed plan nodes of every DataFrame written to Parquet within the context."""
    plan_nodes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        plan_nodes.extend(get_executed_plan_nodes(writer._df))
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield plan_nodes
