import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from starshelf.llm.tokens import BYTE_BPE, ID_TYPE, get_tokenizer_path
from starshelf.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def test_stages_filter_deduplicate_and_pack_documents(spark):
    clean_texts = {n: generate_text(n, 200) for n in range(60)} | {
        None: generate_text(60, 30_000)
    }
    unique_text = generate_text(61, 150)
    # Synthetic bad data: symbol noise, an exact duplicate, a near duplicate and a copied passage.
    bad_texts = [
        clean_texts[0].replace(" ", "### "),
        clean_texts[1],
        clean_texts[2] + " end",
        unique_text + clean_texts[3][:400],
    ]
    rows = [
        *clean_texts.items(),
        (4, clean_texts[4]),
        *enumerate([*bad_texts, *EDGE_CASE_TEXTS], start=100),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    assert ids_by_stage[0] == [None, *range(5), *range(4, 60), 101, 102, 103]
    assert ids_by_stage[1] == ids_by_stage[2] == [None, *range(60), 103]
    expected_texts = clean_texts | {103: unique_text}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }

    packed_ids = dict.fromkeys(expected_texts, b"")
    for segment in (
        corpus_pipeline.STAGES[-1][1](spark, docs, "unused").orderBy("start").collect()
    ):
        packed_ids[segment.doc_id] += segment.ids
    decode = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE)).decode
    assert {
        n: decode(np.frombuffer(ids, ID_TYPE)[:-1]) for n, ids in packed_ids.items()
    } == expected_texts


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
