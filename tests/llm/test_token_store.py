import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from starshelf.llm.perfect_hash import get_buckets, build_seeds, get_slots
from starshelf.llm.token_store import TokenStore, stored_token_ids
from starshelf.llm.tokens import BYTE_BPE, ID_TYPE, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, sort_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100_000])
def test_hash_is_minimal_perfect_and_independent_of_key_order(size):
    keys = np.arange(size) * 3 - 5
    seeds = build_seeds(keys)
    assert sorted(get_slots(keys, seeds[get_buckets(keys, size)], size)) == list(
        range(size)
    )
    assert np.array_equal(seeds, build_seeds(keys[::-1].copy()))


def test_store_writes_shards_in_doc_id_order_and_supports_lookups(
    spark, tmp_path, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 150_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    texts = {n * 10**17 - 2**61: text for n, text in enumerate(texts)}
    docs_df = with_conflicting_columns(documents(spark, texts.items()))
    path = tmp_path / "my store"
    TokenStore.write(docs_df, str(path), get_tokenizer_path(BYTE_BPE), end_id=0)
    expected = {doc_id: ids_of(text) for doc_id, text in texts.items()}

    payload = b"".join(
        shard.read_bytes() for shard in sorted(path.glob("payload/*.bin"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == sum(expected.values(), [])

    store = TokenStore.open(str(path))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert all(store.get(missing_id) is None for missing_id in range(200))
    lookup_ids = [*list(texts)[::3], -(2**61), 17, None]
    actual = store.lookup(documents(spark, zip(lookup_ids))).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in actual
    ) == [(doc_id, expected[doc_id]) for doc_id in lookup_ids[:-3]]
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, str(path), get_tokenizer_path(BYTE_BPE), end_id=0)


@pytest.mark.parametrize(
    "rows",
    [[(1, "One"), (2, "Two of it"), (2, "Two of it"), (3, None), (None, "No id")], []],
    ids=["odd", "empty"],
)
def test_round_trip_preserves_all_rows(spark, tmp_path, ids_of, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    ids = [np.array(ids_of(text), ID_TYPE) for _, text in rows]
    assert collect_sorted(stored_token_ids(spark, str(tmp_path))) == sort_rows(
        (doc_id, offset, len(tokens), zlib.crc32(tokens))
        for (doc_id, _), tokens, offset in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    )
