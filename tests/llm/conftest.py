import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sluiceway.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from sluiceway.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def samples(data_root):
    """Return the path to the sample corpus."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(samples):
    table = pq.read_table(f"{samples}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary():
    return get_tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference encoder that gets token IDs directly from ``tokenizers`` and appends the EOS token."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
