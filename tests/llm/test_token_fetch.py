import os

import pytest

from tests.llm.texts import random_text
from tests.support import values
from tickfolio.llm.encoding import Encoder
from tickfolio.llm.queries import END_TOKEN_ID, VOCABULARY_FILE
from tickfolio.llm.token_files import (
    fetch_documents,
    read_token_files,
    write_token_files,
)


@pytest.fixture
def token_folder(corpus, tmp_path):
    def write_tokens(rows):
        encoder = Encoder.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), END_TOKEN_ID
        )
        write_token_files(corpus(rows), str(tmp_path / "tokens"), encoder, files=4)
        return str(tmp_path / "tokens")

    return write_tokens


def test_fetch_deduplicates_requests_and_ignores_unknown_ids(
    spark, frame, token_folder
):
    token_dir = token_folder(
        [(doc_id, random_text(doc_id, 20)) for doc_id in range(0, 80, 2)]
    )
    all_rows = values(read_token_files(spark, token_dir))
    for requested_ids in ([78, 0, 40, 40, 41, None, -5, 1000], range(80), [1000], []):
        requests = frame(
            "doc_id bigint, start string",
            *((doc_id, "extra") for doc_id in requested_ids)
        )
        assert values(fetch_documents(requests, token_dir)) == [
            row for row in all_rows if row[0] in requested_ids
        ]


def test_fetch_from_empty_dataset_returns_no_rows(frame, token_folder):
    assert values(fetch_documents(frame("doc_id bigint", (1,)), token_folder([]))) == []
