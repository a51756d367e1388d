import io
import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_ROWS, get_texts_by_id, random_text
from tests.support import values
from tickfolio.llm import queries
from tickfolio.llm.encoding import Encoder
from tickfolio.llm.seekable import CorruptFileError, SeekableReader
from tickfolio.llm.token_files import read_token_files, write_token_files

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, random_text(doc_id, doc_id)) for doc_id in range(30)),
    (40, "It's <|endoftext|>x<|startoftext|> 'S ΟΔΟΣ a ́b 1234 \u0085we'll\x0bgo"),
    (41, "x^2 ^ ^^"),
]


def get_vocabulary_path(filename=queries.VOCABULARY_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_with_reference_tokenizer(rows, vocab_file=queries.VOCABULARY_FILE):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocab_file))
    texts = get_texts_by_id(rows)
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for text in texts.values()
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, offset, ids in zip(texts, offsets, encoded)
    ]


def write(documents, token_dir, vocab_file=queries.VOCABULARY_FILE, by_word=True):
    write_token_files(
        documents,
        str(token_dir),
        Encoder.from_file(get_vocabulary_path(vocab_file), 2, by_word),
        files=3,
    )
    return token_dir


@pytest.mark.parametrize(
    "name, by_word", [(queries.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_files_contain_reference_token_ids_in_order(
    spark, corpus, tmp_path, name, by_word
):
    token_dir = write(corpus(ROWS), tmp_path / "to kens", name, by_word)
    expected = encode_with_reference_tokenizer(ROWS, name)
    assert values(read_token_files(spark, str(token_dir))) == expected

    compressed = b"".join(
        path.read_bytes() for path in sorted(token_dir.glob("tokens-*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        row[-1] for row in expected
    )


def test_corrupt_frame_fails_only_reads_that_access_it(spark, corpus, tmp_path):
    rows = [(doc_id, random_text(doc_id, 3)) for doc_id in range(30)]
    token_dir = write(corpus(rows), tmp_path / "tokens")
    # Flip one bit to corrupt the first frame.
    first_file = min(token_dir.glob("tokens-*.zst"))
    content = bytearray(first_file.read_bytes())
    content[12] ^= 1
    first_file.write_bytes(content)

    expected = encode_with_reference_tokenizer(rows)
    assert values(read_token_files(spark, str(token_dir), [29, 1, 77])) == [
        expected[1],
        expected[29],
    ]
    with pytest.raises(PythonException, match="frame 0 fails its checksum"):
        read_token_files(spark, str(token_dir), [0]).collect()
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(content[:-1]))


def test_writes_empty_table_and_rejects_overwrite(spark, corpus, tmp_path):
    token_dir = write(corpus([]), tmp_path / "tokens")
    assert values(read_token_files(spark, str(token_dir))) == []
    with pytest.raises(FileExistsError):
        write(corpus([]), token_dir)


def test_sample_data_matches_reference_tokenizer(spark, sample_dir):
    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (*row[:-1], zlib.crc32(row[-1]))
        for row in encode_with_reference_tokenizer(rows)
    ]
    assert values(queries.token_file_digests(spark, sample_dir)) == expected
