import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.bpe import SPLIT, Encoder, decode, encode, pre_tokens, read_ranks


RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
LIBRARY = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=RANKS, special_tokens={})
ENCODER = Encoder(RANKS)
TEXT = st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t\x1c\x85\xa0'stredlvm12²½ǅ_a")))


def ids(text):
    return np.frombuffer(ENCODER([text])[0], np.int32).tolist()


@settings(max_examples=2000, deadline=None)
@given(TEXT)
def test_any_text_gets_the_ids_of_the_tokenizer_library(text):
    assert "".join(pre_tokens(text)) == text
    assert ids(text) == LIBRARY.encode_ordinary(text)


def test_every_character_gets_the_ids_of_the_tokenizer_library():
    for start in range(0, 0x110000, 0x400):
        if not 0xD800 <= start < 0xE000:
            text = "".join(f"a{chr(c)}1{chr(c)} " for c in range(start, start + 0x400))
            assert ids(text) == LIBRARY.encode_ordinary(text), hex(start)


def test_documents_round_trip(spark, odd, odd_docs, no_docs):
    for docs in (spark.read.parquet(f"{odd}/documents.parquet"), odd_docs, no_docs):
        texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)
        rows = decode(encode(docs, RANKS), RANKS).collect()
        assert sorted(((r.doc_id, bytes(r.bytes).decode()) for r in rows), key=str) == texts
        expected = sorted((str((i, LIBRARY.encode_ordinary(t))) for i, t in texts))
        assert sorted(str((r.doc_id, r.ids)) for r in rows) == expected
