"""The queries and the pipeline over whole dataset folders, against plain loops."""

import re
import zlib

import corpus_pipeline
from freightstats.llm import queries
from tests.conftest import dataset

FOLDER = dataset("sf0.001")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def documents(spark):
    return {r.doc_id: r for r in queries.documents(spark, FOLDER).collect()}


def test_languages_of_held_out_documents(spark):
    docs = {r.doc_id: r for r in queries.documents(spark, dataset("sf0.01")).collect()}
    found = queries.document_languages(spark, dataset("sf0.01")).collect()
    assert {r.doc_id for r in found} == docs.keys() and len(found) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in found)
    judged = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and docs[r.doc_id].lang and docs[r.doc_id].text]
    assert len(judged) > 200 and sum(judged) >= 0.97 * len(judged)


def test_pipeline_keeps_one_of_each_and_encodes_it(spark):
    docs = documents(spark)
    found = corpus_pipeline.run(spark, FOLDER).collect()
    kept = {r.doc_id for r in found}
    assert kept <= docs.keys() and len(kept) > 0.4 * len(docs)
    texts = [(docs[key].text or "").translate(A_TO_Z) for key in kept]
    assert len(set(texts)) == len(texts) and all(re.search(r"[^\W\d_]", text) for text in texts)

    def passages(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))}

    where = {}
    sets = [passages(text) for text in texts]
    for k, own in enumerate(sets):
        for passage in own:
            where.setdefault(passage, []).append(k)
    shared = {}
    for rows in where.values():
        for a in rows:
            for b in rows:
                if a < b:
                    shared[a, b] = shared.get((a, b), 0) + 1
    assert all(100 * n < 80 * (len(sets[a]) + len(sets[b]) - n) for (a, b), n in shared.items())
