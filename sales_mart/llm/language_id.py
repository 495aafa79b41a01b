"""Tell a text's language by cross-parsing.

For each language a suffix automaton holds labelled text. A new text is read
word by word as a row of phrases, each the longest match with the labelled text
from where the last one ended. The language that needs the fewest phrases,
normalised by the amount of its labelled text, wins.
"""

import re
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.llm.workers import per_worker, worth_remembering

UNKNOWN = "und"
# Runs of letters; regular expressions also count numbers such as fractions and Roman numerals as letters.
WORDS = re.compile(r"[^\W\d_]+")
# Labelled text per language: whole texts of at most this many documents, until they have this many characters.
SAMPLES = 60
SAMPLE_CHARS = 30_000
# The languages to tell apart: those with most labelled documents.
LANGUAGES = 200


def suffix_automaton(text: str) -> dict:
    """The start state of an automaton that accepts every substring of a text.

    A state is a dict from the next character to the next state.
    """
    start: dict = {}
    length, link = {id(start): 0}, {id(start): None}
    last = start
    for char in text:
        state: dict = {}
        length[id(state)] = length[id(last)] + 1
        walk = last
        while walk is not None and char not in walk:
            walk[char] = state
            walk = link[id(walk)]
        if walk is None:
            link[id(state)] = start
        else:
            follower = walk[char]
            if length[id(follower)] == length[id(walk)] + 1:
                link[id(state)] = follower
            else:
                # The follower also ends longer matches: split off the shorter ones.
                shorter = dict(follower)
                length[id(shorter)] = length[id(walk)] + 1
                link[id(shorter)] = link[id(follower)]
                link[id(follower)] = link[id(state)] = shorter
                while walk is not None and walk.get(char) is follower:
                    walk[char] = shorter
                    walk = link[id(walk)]
        last = state
    return start


def count_phrases(text: str, start: dict) -> int:
    """How many longest matches, one after the other, make up a text; an unseen character counts as one."""
    phrases, state = 0, start
    for char in text:
        after = state.get(char)
        if after is None:
            phrases += state is not start
            after = start.get(char)
            if after is None:
                phrases += 1
                after = start
        state = after
    return phrases + (state is not start)


def letter_runs(word: str) -> list[str]:
    """The parts of a word that are letters only."""
    return [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()


def letters_only(text: str) -> str:
    """A text in lower case with one space for everything between letters."""
    return " ".join(run for word in WORDS.findall(text.lower()) for run in letter_runs(word))


class WordPhrases(dict):
    """The phrases that each word needs in every language, counted when first asked for.

    The counts are packed into one number, 32 bits each, so that one sum adds
    up a whole text for all languages.
    """

    def __init__(self, automata: list[dict]):
        self.automata = automata

    def __missing__(self, word: str) -> int:
        packed = sum(
            count_phrases(run + " ", start) << 32 * i for run in letter_runs(word) for i, start in enumerate(self.automata)
        )
        if worth_remembering(word, self):
            self[word] = packed
        return packed


class Parser:
    """Predicts languages from labelled text."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(lang for lang, text in samples.items() if text)
        # With little labelled text most phrases are single letters: one costs no less than a letter of any language.
        letter = log2(len(set().union(*samples.values())) + 1)
        self.weights = [max(letter, log2(len(samples[lang]) + 1)) for lang in self.languages]
        self.phrases = WordPhrases([suffix_automaton(samples[lang]) for lang in self.languages])

    def predict(self, text: str) -> tuple[str, float]:
        """The language and how clearly it wins: 0 for a tie, nearing 1 the more phrases the next one needs."""
        # No phrases: no languages, or no letters.
        packed = sum(map(self.phrases.__getitem__, WORDS.findall(text.lower())))
        if not packed:
            return UNKNOWN, 0.0
        costs = sorted(
            ((packed >> 32 * i & 0xFFFFFFFF) * weight, lang)
            for i, (lang, weight) in enumerate(zip(self.languages, self.weights))
        )
        rival = costs[1][0] if len(costs) > 1 else len(text) * self.weights[0]
        return costs[0][1], max(0.0, 1 - costs[0][0] / rival)


def labelled_samples(labelled: DataFrame, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Whole labelled texts of every language, from at most ``samples`` documents each.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. The documents are picked
    by a hash of their id and text, so that a rerun learns the same, until they
    have ``chars`` characters; a longer text is only learned from where no
    shorter one exists. Of more than ``LANGUAGES`` languages, those with most
    documents count, ties to the first in the alphabet.
    """
    texts = labelled.where("lang is not null and length(text) > 0").select(
        "lang", (F.length("text") > chars).alias("long"), F.xxhash64("doc_id", "text").alias("pick"), "text"
    )
    main = texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    order = Window.partitionBy("lang").orderBy("long", "pick", "text")
    picked = texts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= samples)
    before = F.coalesce(F.sum(F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = picked.join(F.broadcast(main), "lang", "left_semi").withColumn("before", before)
    learned: dict[str, str] = {}
    for row in sorted(rows.where(F.col("before") < chars).collect(), key=lambda r: (r["lang"], r["place"])):
        learned[row["lang"]] = learned.get(row["lang"], "") + letters_only(row["text"]) + " "
    return learned


def identify_languages(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """Predict every row's language: all columns of ``docs`` inside ``doc``, ``lang_pred`` and ``score``.

    Only the text is read. Null texts and texts without a letter are ``und``
    with score 0, as is every text when there is no labelled sample. Between
    languages that fit equally well the first in the alphabet wins, with score
    0. Repeated rows get equal results.
    """
    get_parser = per_worker(docs.sparkSession, samples, Parser)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = get_parser()
        for texts in batches:
            yield pd.DataFrame(
                [parser.predict(text) for text in texts], columns=["lang_pred", "score"]
            )

    # Otherwise Spark would work out every prediction a second time for a filter on it.
    once = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    predicted = docs.select(F.struct("*").alias("doc"), once(F.coalesce(text, F.lit(""))).alias("predicted"))
    return predicted.select("doc", "predicted.*")
