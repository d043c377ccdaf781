import os
import random

import pytest

from matspark.llm.pieces import decode_texts, encode_texts, piece_model


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_have_the_best_total_score(path):
    """Against a search over all ways to cut a word."""
    model = piece_model(path)

    def best(word):
        totals = [0.0]
        for end in range(1, len(word) + 1):
            ways = [totals[s] + model.scores[word[s:end]] for s in range(end) if word[s:end] in model.scores]
            if word[end - 1] not in model.scores:
                ways.append(totals[end - 1] + model.unknown)
            totals.append(max(ways))
        return totals[-1]

    rng = random.Random(6)
    words = sorted({"▁" + "".join(rng.choices("theandion漢é\n", k=rng.randrange(12))) for _ in range(500)})
    names = {i: p for p, i in model.ids.items()}
    for word, ids in model.cut(words).items():
        known = [i for i in ids if i in names]
        unknown = sum(c not in model.scores for c in word)
        assert sum(model.scores[names[i]] for i in known) + unknown * model.unknown == best(word)
        assert model.decode(ids) == word.replace("▁", "", 1)


def test_equals_the_library_for_a_unigram_model(path):
    """The library chooses the same pieces once the model says to use scores."""
    model_file = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    import sentencepiece

    proto = model_file.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = ["The quick brown fox jumps over the lazy dog.", "Größere Häuser stehen dort", "international cooperation", "a\nb\tc"]
    assert [x.tolist() for x in piece_model(path).encode(texts)] == library.encode(texts)


def test_round_trip_of_odd_rows(spark, path):
    texts = ["  two  spaces \n and\ttabs ", "", None, "漢字😀\u0000é", "x" * 100_000, "same", "same", " "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "same", None)], "doc_id long, text string, pieces string")
    back = decode_texts(encode_texts(docs, path), path, into="decoded").collect()
    assert all(r.decoded == (r.text or "") for r in back) and len(back) == 9
    assert encode_texts(docs.limit(0), path).count() == 0


def test_decoding_passes_over_missing_lists_and_ids(spark, path):
    ids = piece_model(path).encode(["one word"])[0].tolist()
    rows = spark.createDataFrame([(1, None), (2, [ids[0], None, *ids[1:]]), (3, []), (4, ids)], "doc_id long, pieces array<int>")
    assert {r.doc_id: r.text for r in decode_texts(rows.coalesce(1), path).collect()} == {1: "", 2: "one word", 3: "", 4: "one word"}
