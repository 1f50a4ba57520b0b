"""Packed token sequences against the tokenizer library and a plain first-fit search."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltspan.llm.packing import first_fit, pack_documents, pack_group, padded_sequences

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = [None, "", " ", "one two", "one two", "x" * 5000, "  \n\n <|endoftext|> it's 12³½ é́\u0085　 𝟘\x1c!",
         "Größe\t \tund  Maß\n" * 900, *(f"word{i} and more, " * (i % 60) for i in range(150))]


def test_first_fit_equals_a_plain_search():
    sizes = random.Random(5).choices(range(1, 101), k=300)
    free, plain = [100] * 300, []
    for size in sizes:
        plain.append(next(i for i, room in enumerate(free) if room >= size))
        free[plain[-1]] -= size
    assert first_fit(sizes, 100) == plain


@pytest.mark.parametrize("sizes", [[600] * 500, [1], [99, 1], random.Random(3).choices(range(1, 1000), k=999)])
def test_groups_hold_every_id_once_and_pad_one_sequence_at_most_much(sizes):
    packed = pack_group(np.array(sizes), 1000)
    assert sorted((row, i) for row, lo, hi, _, _ in packed for i in range(lo, hi)) == [
        (row, i) for row, size in enumerate(sizes) for i in range(size)]
    used = defaultdict(int)
    for _, lo, hi, place, offset in sorted(packed, key=lambda p: p[3:]):
        assert used[place] == offset
        used[place] += hi - lo
    assert max(used.values()) <= 1000
    assert sum(1000 - n > 8 for n in used.values()) <= 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder of tokenizers")
def test_packed_documents_hold_the_tokenizers_ids(spark):
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(TEXTS)], "doc_id long, text string, ids int")
    packed = pack_documents(docs, TOKENIZER)
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.start))
    tokenizer, found, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.start == len(found[row.doc_id]) and row.length == len(row.ids)
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        found[row.doc_id] += row.ids
        sequences[row.sequence_id].append((row.offset, row.ids))
    for i, text in enumerate(TEXTS):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert {r.doc_tokens - len(found[r.doc_id]) for r in rows} == {0}
    whole = {key: sum((ids for _, ids in sorted(parts)), []) for key, parts in sequences.items()}
    padded = {r.sequence_id: r for r in padded_sequences(packed).collect()}
    assert padded.keys() == whole.keys()
    for key, ids in whole.items():
        assert padded[key].ids == ids + [0] * padded[key].n_padding
        assert len(padded[key].ids) == 1024 or len(ids).bit_count() == 1
    assert sum(r.n_padding for r in padded.values()) <= 1024 + len(padded) * 8
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
