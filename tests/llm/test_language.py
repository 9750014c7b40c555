"""Whether a text is in a known language does not depend on how many languages are learned."""

import pytest

import corpus_pipeline

# Made-up languages: 40 words that all of them share and 10 of their own.
COMMON = [f"{a}{b}n" for a in ("ba", "de", "fi", "go", "hu", "ka", "le", "mi") for b in ("ra", "se", "ti", "vo", "zu")]


def prose(number):
    own = [f"{chr(97 + number)}{chr(97 + k)}{chr(110 - number)}oe" for k in range(10)]
    return " ".join(COMMON + own)


@pytest.mark.parametrize("languages", [2, 4, 12])
def test_clean_texts_stay_and_noise_goes(spark, languages):
    clean = [(k, prose(k), f"l{k:02}") for k in range(languages)]
    noise = [(100, "xqjw wqxz 77 pqqx zzxw qwjx", None), (101, "12 34", None), (102, None, None)]
    docs = spark.createDataFrame(clean + noise, "doc_id long, text string, lang string")
    left = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in left) == list(range(languages))
