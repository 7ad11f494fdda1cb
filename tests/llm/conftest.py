"""Sample data and tokenizer fixtures shared by the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tickmood.llm.vocabulary import tokenizer_file


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
