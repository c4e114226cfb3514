"""Languages told apart on texts that were not learned. All words are made up."""

import random

import numpy as np

from wagegrid.llm import language_id, textarrays as ta

SYLLABLES = {"aa": "ka lo mi rü se".split(), "bb": "gri što ven ář ul".split(), "cc": "дом ник ра сто ве".split()}


def _text(lang, seed, size=12):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(size))


def test_held_out_texts(spark):
    rows = [(k, _text(lang, k), lang, 0.5) for k, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    odd = spark.createDataFrame([(900, None, "aa", 0.0), (901, "", "bb", 0.0), (902, "12 .,!", None, 0.0), (None, _text("cc", 1, 9000).upper(), None, 0.0)], docs.schema)
    profiles = language_id.fit_profiles(docs.where("doc_id < 90").unionByName(odd))
    assert profiles.languages == ["aa", "bb", "cc"]
    got = {r.doc_id: r for r in language_id.identify(docs.unionByName(odd).repartition(3), profiles).collect()}
    right = [got[k].lang_pred == lang for k, _, lang, _ in rows if k >= 90]
    assert np.mean(right) > 0.97 and all(0 <= r.score <= 1 for r in got.values())
    assert {got[k].lang_pred for k in (900, 901, 902)} == {"und"} and got[None].lang_pred == "cc"
    untaught = language_id.fit_profiles(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, untaught).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), profiles).count() == 0


def test_vectors_equal_a_sum_letter_by_letter():
    texts = ["Ab c", "", "éß-x"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    got = np.concatenate(list(language_id.text_vectors(data, np.cumsum([0, *(len(t.encode()) for t in texts)]))))
    for text, own in zip(texts, got):
        line, want = [0, *(ord(c.lower()) if c.isalpha() else 0 for c in text), 0], np.zeros(language_id.WIDTH)
        for k in range(1, len(line) - 1):
            if line[k]:
                a, b, c = language_id.letter_vectors(np.array(line[k - 1:k + 2]))
                want += np.roll(a, 2) * np.roll(b, 1) * c
        assert (own == want).all()
