"""Languages and toxicity: what is learned must hold for texts not learned from."""

import random

import numpy as np
import pandas as pd

from hourglass.llm.language_mixture import identified, keep_identified, language_shares, learn_languages
from hourglass.llm.recurrent import RecurrentNetwork, character_codes, sigmoid
from hourglass.llm.toxicity import WINDOW, fit_toxicity, learn_toxicity, toxicity, word_windows, worst_logits

# Made-up languages: syllables of their own, and some in common.
SYLLABLES = {"xa": ["kro", "vit", "zem", "lu", "na"], "xb": ["sha", "oum", "eel", "lu", "na"], "xc": ["ñi", "què", "tla", "lu", "po"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)) + "."


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(5, 200)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    learned = spark.createDataFrame([*rows, (900, None, "xa"), (901, "kro", None)], "doc_id long, text string, lang string")
    model = learn_languages(learned)
    assert model.languages == ["xa", "xb", "xc"]
    fresh = [(sentence(rng, lang, 40), lang) for lang in list(SYLLABLES) * 20]
    assert np.mean([model.languages[s.argmax()] == lang for s, (_, lang) in zip(language_shares([t for t, _ in fresh], model), fresh)]) > 0.95
    mixed = sentence(rng, "xa", 300) + sentence(rng, "xb", 100)
    shares = language_shares([mixed], model)[0]
    assert abs(shares[0] - 0.75) < 0.1 and abs(shares[1] - 0.25) < 0.1 and shares[2] == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 3"), (4, "KRO VIT ZEM vit"), (5, mixed * 50)], "found long, text string")
    got = {r.found: r.at for r in odd.select("found", identified(odd.text, model).alias("at")).collect()}
    assert [got[k].lang for k in range(1, 6)] == ["und", "und", "und", "xa", "xa"] and got[1].share == 0
    assert sorted(r.found for r in keep_identified(odd, model).collect()) == [4, 5]


def test_rare_languages_among_many_documents(spark):
    many = spark.range(100_000).selectExpr("id AS doc_id", "'kro vit zem' AS text", "'xa' AS lang")
    rare = spark.createDataFrame([(100_000 + k, f"sha oum eel {chr(97 + k) * 3}", f"xb{k}") for k in range(10)], many.schema)
    model = learn_languages(many.unionByName(rare))
    assert model.languages == ["xa", *(f"xb{k}" for k in range(10))]
    assert model.languages[language_shares(["oum sha ccc eel ccc"], model)[0].argmax()] == "xb2"


def test_no_labelled_language(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    table = spark.createDataFrame([("abc",)], "text string")
    assert table.select(identified(table.text, learn_languages(empty)).alias("at")).first()["at"].lang == "und"


def test_gradients():
    rng = np.random.default_rng(0)
    network = RecurrentNetwork(9, size=3, inputs=4)
    network.values = {k: v.astype(np.float64) for k, v in network.values.items()}
    network.values["words"][1:] = rng.standard_normal((8, 4))
    codes, windows, padding = character_codes([f"w{k}" for k in range(9)]), rng.integers(0, 9, (5, 6)), np.zeros((5, 6), bool)
    padding[0, 4:] = True
    labels, known = np.array([0, 1, 1, 0, 1]), np.arange(9)

    def loss():
        logits = network.forward(network.inputs(known, codes)[1], windows, padding)
        return float((np.logaddexp(0, logits) - labels * logits).sum())

    keep = []
    vectors, gates = network.inputs(known, codes)
    slope = network.backward(sigmoid(network.forward(gates, windows, padding, keep)) - labels, windows, vectors, known, codes, keep)
    for name, values in network.values.items():
        at = np.unravel_index(np.abs(slope[name]).argmax(), values.shape)
        before = values[at]
        values[at] = before + 1e-4
        up = loss()
        values[at] = before - 1e-4
        assert abs((up - loss()) / 2e-4 - slope[name][at]) < 1e-4, name
        values[at] = before


def test_windows_cover_all_words():
    sizes = np.array([0, 1, WINDOW, WINDOW + 1, 500, 0])
    places, owner = word_windows(sizes)
    assert set(places[places >= 0].tolist()) == set(range(sizes.sum())) and set(owner) == {1, 2, 3, 4}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    insults = ["grumpf", "blarg", "zonk"]  # made up for the test

    def text(toxic, words):
        made = sentence(rng, "xa", words).split()
        if toxic:
            made[rng.randrange(words)] = rng.choice(insults)
        return " ".join(made)

    labels = [i % 2 for i in range(300)]
    model = fit_toxicity([text(y, rng.randint(5, 90)) for y in labels], np.array(labels), turns=2, steps=60)
    fresh = [text(y, 400) for y in labels[:60]]
    assert np.mean((worst_logits(fresh, model) + model.shift > 0) == np.array(labels[:60])) > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?! ..."), (4, fresh[0] * 30), (5, fresh[0] * 30 + " zonk")], "score long, text string")
    got = {r.score: r.found for r in odd.select("score", toxicity(odd.text, model).alias("found")).collect()}
    assert got[1] == got[2] == got[3] == 0 and got[4] < 0.5 < got[5]


def test_toxicity_without_both_classes(spark):
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": [1, 2], "text": ["a", "b"]}))
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    assert docs.select(toxicity(docs.text, learn_toxicity(docs, labels)).alias("s")).agg({"s": "max"}).first()[0] < 0.5


def test_passages_lie_whole_in_a_window():
    for size in (1, 16, 31, 32, 33, 100, 257):
        windows = [set(w[w >= 0].tolist()) for w in word_windows(np.array([size]))[0]]
        assert all(any(set(range(a, min(a + 17, size))) <= w for w in windows) for a in range(max(1, size - 16)))


def test_labels_of_other_documents_have_no_effect(spark):
    docs = spark.createDataFrame([(k, f"good word{k % 7} here" if k % 2 else f"awful word{k % 7} here") for k in range(60)], "doc_id long, text string")
    own = [(k, 1 - k % 2) for k in range(60)]
    models = [learn_toxicity(docs, spark.createDataFrame(own + other, "doc_id long, toxic int"), 20) for other in ([], [(k, 1) for k in range(1000, 3000)])]
    assert models[0].vocabulary == models[1].vocabulary and models[0].shift == models[1].shift
