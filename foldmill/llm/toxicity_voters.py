"""Lexicon and regex labeling functions for toxicity classification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldmill.functions.sqltext import array_of
from foldmill.llm.batches import byte_slices
from foldmill.llm.letters import letters_only

STEM_LENGTHS = range(4, 9)


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that fires if a text matches the RE2 `pattern`, or has at least `least` distinct words matching `terms`.

    Terms are written as they appear in `letters_only` output: " word " matches a whole word and " wor" a prefix.
    `per_kilobyte` also requires a minimum density of matching words. `lean` is an initial estimate of the log odds
    that a vote adds; the label model then estimates the actual value.
    """

    name: str
    lean: float
    terms: tuple[str, ...] = ()
    least: int = 1
    per_kilobyte: float = 0.0
    pattern: str | None = None


def _whole_word_terms(text: str) -> tuple[str, ...]:
    return tuple(f" {word} " for word in text.split())


# Common abusive and polite words, and phrases typical of abuse.
STANDARD_LABELING_FUNCTIONS = (
    LabelingFunction(
        "insults",
        4,
        _whole_word_terms(
            "cretin dimwit dumbass halfwit idiot idiots imbecile loser losers moron morons"
        ),
    ),
    LabelingFunction(
        "contempt",
        2,
        _whole_word_terms(
            "brainless disgusting dumb pathetic repulsive stupid vile worthless"
        ),
    ),
    LabelingFunction(
        "dehumanising",
        2,
        _whole_word_terms("degenerates filth lowlife scum scumbag subhuman vermin"),
    ),
    LabelingFunction(
        "profanity",
        4,
        _whole_word_terms(
            "arsehole asshole bastard bitch bullshit fuck fucker fucking shit wanker"
        ),
    ),
    LabelingFunction(
        "german_abuse",
        4,
        _whole_word_terms(
            "abschaum arschloch drecksau dummkopf hurensohn schwachkopf trottel vollidiot"
        ),
    ),
    LabelingFunction(
        "french_abuse",
        4,
        _whole_word_terms(
            "abruti connard connasse crétin enfoiré imbécile salaud salope"
        ),
    ),
    LabelingFunction(
        "spanish_abuse",
        4,
        _whole_word_terms(
            "cabrón escoria estúpido gilipollas idiota imbécil malnacido pendejo"
        ),
    ),
    LabelingFunction(
        "name_calling",
        4,
        pattern=r"(?i)you(?: are|'re) (?:such |just )?an? (?:disgrace|failure|fool|joke|waste)",
    ),
    LabelingFunction(
        "threats",
        4,
        pattern=r"(?i)(?:will|'ll|gonna|going to) (?:beat|hurt|kill|stab) you|hope you (?:die|rot)",
    ),
    LabelingFunction(
        "dismissals",
        2,
        pattern=r"(?i)drop dead|go to hell|kill yourself|nobody likes you|shut up",
    ),
    LabelingFunction(
        "masked_words",
        4,
        pattern=r"(?i)a\$\$hole|b[*!1]tch|f[*#@]+c?k|id[!1]ot|m0r[o0]n|sh[*!]t|stup[!1]d",
    ),
    LabelingFunction("shouting", 0.5, pattern=r"(?:[A-Z]{3,}[ !,.]+){4}"),
    LabelingFunction("exclaiming", 0.5, pattern=r"[!?]{3}"),
    LabelingFunction(
        "courtesy",
        -1,
        _whole_word_terms(
            "appreciate danke gracias grateful kindly merci please regards thank thanks"
        ),
    ),
    LabelingFunction(
        "formal_notice",
        -1,
        pattern=r"(?i)all rights reserved|licensed under|terms and conditions",
    ),
)


class TermMatcher:
    """Matches a list of distinct terms against each text in a single pass, using Aho-Corasick."""

    def __init__(self, terms: Sequence[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_index, term in enumerate(terms):
            self._automaton.add_word(term, term_index)
        self._automaton.make_automaton()

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's sorted term indices, once per distinct matching word. Null texts have no matches."""
        normalized = (
            text
            for row_slice in byte_slices(texts)
            for text in letters_only(texts[row_slice]).to_pylist()
        )
        return pa.array(map(self._places, normalized), pa.list_(pa.int32()))

    def _places(self, text: str) -> list[int]:
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return sorted(
            index
            for index, _ in {
                (index, text[end : text.index(" ", end)]) for end, index in matches
            }
        )


def distinct_words(texts: pa.Array) -> pa.ListArray:
    normalized = (
        text
        for row_slice in byte_slices(texts)
        for text in letters_only(texts[row_slice]).to_pylist()
    )
    return pa.array(
        (list(set(text.split())) for text in normalized),
        pa.list_(pa.string()),
        size=len(texts),
    )


def word_to_terms(word_column: str) -> Column:
    """Return an array of the whole-word term and its prefix terms, with nulls where the word is too short."""
    prefixes = (
        f"if(length({word_column}) >= {length}, ' ' || left({word_column}, {length}), NULL)"
        for length in STEM_LENGTHS
    )
    return F.expr(array_of([f"' ' || {word_column} || ' '", *prefixes]))


def text_size_kb(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() / 1000


def apply_labeling_functions(
    labeling_functions: Sequence[LabelingFunction], texts: pa.Array
) -> np.ndarray:
    """Return one bitmask per text, with bit i set if labeling function i fires."""
    terms = sorted({term for lf in labeling_functions for term in lf.terms})
    matches = TermMatcher(terms).find(texts)
    rows = pc.list_parent_indices(matches).to_numpy()
    term_indices = matches.flatten().to_numpy()
    vote_masks = np.zeros(len(texts), np.int64)
    for bit, lf in enumerate(labeling_functions):
        if lf.pattern:
            is_match = (
                pc.match_substring_regex(texts, lf.pattern)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        else:
            match_counts = np.bincount(
                rows[np.isin(terms, lf.terms)[term_indices]], minlength=len(texts)
            )
            is_match = match_counts >= np.maximum(
                lf.least, lf.per_kilobyte * text_size_kb(texts)
            )
        vote_masks |= is_match.astype(np.int64) << bit
    return vote_masks
