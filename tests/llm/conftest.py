import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import awkward_rows
from tests.support import read_table_records


@pytest.fixture(params=["awkward", "empty"])
def odd_rows(request):
    return awkward_rows() if request.param == "awkward" else []


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    return [
        (row["doc_id"], row["text"])
        for row in read_table_records(sample_dir, "documents")
    ]


@pytest.fixture
def no_broadcasts(monkeypatch, set_conf):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    monkeypatch.setattr("tocsin.operators.joins.MAX_BROADCAST_BYTES", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all cached and shuffle data before each Parquet write."""
    java_context = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        block_manager = java_context.sc().env().blockManager()
        java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            block_manager.executorId()
        )
        for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
            block_manager.master().removeRdd(rdd_id, True)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
