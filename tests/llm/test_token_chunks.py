"""Texts encoded in groups, against the tokenizer's own ids."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetgrid.llm import token_file

TEXTS = [None, "", " ", "\n\n", "Plain words, twice: plain words.", "tab\tand\r\nbreak", "Größe  ½ 東京 🚌 don't", "<|endoftext|> x",
         "long " * 3000, "é     end", None, "last"]


@pytest.mark.parametrize("group_bytes", [1, 50, 1_000_000])
def test_groups_keep_every_text_and_its_ids(monkeypatch, group_bytes):
    monkeypatch.setattr(token_file, "GROUP_BYTES", group_bytes)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_file.TOKENIZER)
    library, encoder = Tokenizer.from_file(path), token_file.ChunkEncoder(path)
    batch = pa.RecordBatch.from_pydict({"text": pa.array(["before", *TEXTS], pa.string())}).slice(1)
    groups = list(token_file.text_groups(batch))
    assert [t for g in groups for t in g.column("text").to_pylist()] == TEXTS
    found = [ids.tolist() for g in groups for ids in encoder.encode(g.column("text"))]
    assert found == [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert not list(token_file.text_groups(batch.slice(0, 0)))
