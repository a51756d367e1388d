"""A task that dies halfway is run again, and must leave no trace in any result."""

import os

import pytest
from pyspark import TaskContext

from tests.llm.texts import replace_random_words, random_text
from tests.support import values
from tickfolio.llm.encoding import Encoder
from tickfolio.llm.line_dedup import LineIndex, drop_common_lines
from tickfolio.llm.near_duplicates import near_duplicate_classes
from tickfolio.llm.passage_dedup import remove_repeated_passages
from tickfolio.llm.queries import END_TOKEN_ID, VOCABULARY_FILE
from tickfolio.llm.token_files import read_token_files, write_token_files

ROWS = [
    (
        n,
        f"{replace_random_words(random_text(n % 10, 120), n, n % 2)}\nthe same last line",
    )
    for n in range(30)
]


def fail_first_task_attempt(documents):
    """The same rows, but the first attempt of every task that reads them fails after its first batch."""

    def relay(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

    return documents.mapInArrow(relay, documents.schema)


def without_common_lines(documents):
    return drop_common_lines(documents, LineIndex.build(documents))


@pytest.mark.parametrize(
    "operator", [near_duplicate_classes, without_common_lines, remove_repeated_passages]
)
def test_results_do_not_change(frame, operator):
    documents = frame("doc_id bigint, text string", *ROWS).repartition(2, "doc_id")
    assert values(operator(fail_first_task_attempt(documents))) == values(
        operator(documents)
    )


def test_a_token_file_that_was_begun_is_written_anew(spark, corpus, tmp_path):
    class DyingEncoder(Encoder):
        def encode(self, texts):
            for ids in super().encode(texts):
                yield ids
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("a failure made up for the test")

    def written_by(kind):
        folder = tmp_path / kind.__name__
        encoder = kind.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), END_TOKEN_ID
        )
        write_token_files(corpus(ROWS), str(folder), encoder, files=2)
        assert len(list(folder.glob("tokens-*"))) == 2
        return values(read_token_files(spark, str(folder)))

    assert written_by(DyingEncoder) == written_by(Encoder)
    assert list(tmp_path.glob("DyingEncoder/_tokens-*"))
