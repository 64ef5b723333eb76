from __future__ import annotations

import os

import pyarrow as pa

from sensorlake.llm import tokens


def test_new_pieces_are_encoded_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(tokens, "ENCODED_TOGETHER", 7)
    pieces = tokens.PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain, sizes = pieces.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

    pieces.tokenizer = Counting()
    text = " ".join(f"word{i} naïve" for i in range(50))
    ids, count = pieces.encode(pa.array([text, None]))
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert count.tolist() == [len(ids), 0]
    assert max(sizes) == 7
