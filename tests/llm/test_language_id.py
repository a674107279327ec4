import random

from tests.llm.corpus import ODD_TEXTS, documents
from voltmart.llm.language_id import UNKNOWN, _words, grams, learn, predict_languages

# Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"aa": "ka to mi ru sen", "bb": "sch ung ver keit ein", "cc": "eau tion ré ou vi"}


def speak(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n))


def test_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, speak(rng, lang, 40), lang, None, None) for i in range(300) for lang in [rng.choice("abc") * 2]]
    docs = spark.createDataFrame(rows + [(900, "no label here", None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    filters = learn(docs)
    assert filters.languages == ["aa", "bb", "cc"]
    unseen = [rng.choice(["aa", "bb", "cc"]) for _ in range(100)]
    found, scores = filters.predict([speak(rng, lang, 12) for lang in unseen])
    assert found == unseen and (scores > 0.5).all()
    odd = {r.doc_id: r for r in predict_languages(documents(spark, ODD_TEXTS), filters).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (odd[i].lang_pred == UNKNOWN) == (not any(c.isalpha() for c in text or "")) and 0 <= odd[i].score <= 1
    assert set(learn(docs.limit(0)).predict(["some text"])[0]) == {UNKNOWN}


def test_related_languages_that_share_most_words(spark):
    """Three made-up languages have three words in four in common; filters return all that know a word."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    common = [word() for _ in range(90)]
    own = {lang: common + [word() for _ in range(30)] for lang in SYLLABLES}
    rows = [(i, " ".join(rng.choices(own[lang], k=40)), lang, None, None) for i in range(400) for lang in [rng.choice("abc") * 2]]
    filters = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    row, gram = grams(common)
    for at in _words(gram, len(filters.table)):
        assert (filters.table[at, 0] & 7 == 7).mean() > 0.95
    unseen = [rng.choice(["aa", "bb", "cc"]) for _ in range(200)]
    found, _ = filters.predict([" ".join(rng.choices(own[lang], k=20)) for lang in unseen])
    assert sum(a == b for a, b in zip(found, unseen)) >= 190
