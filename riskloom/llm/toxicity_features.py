"""Text features for the toxicity model: lexicon hits, second-person proximity, all-caps words and obfuscation."""

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import TokenizedWords, as_numpy

# Common English insults and profanity. Other words, and other languages, are learned from the labels.
SEED_LEXICON = tuple("""
    asshole bastard bitch bullshit clown clowns coward crap cretin degenerate dickhead disgusting dumb dumbass filth
    fool fools freak fuck fucking garbage idiot idiotic idiots imbecile jerk liar loser losers moron moronic morons
    parasite pathetic prick scum scumbag shit slut stupid trash ugly useless vermin vile whore worthless
    """.split())
# Forms of "you" in English, German, French and Spanish.
SECOND_PERSON = tuple("""
    you your yours yourself yourselves you're ur du dich dir dein deine euch tu toi vous votre tú usted ustedes
    """.split())
# Maps leetspeak digits and symbols to letters, and removes separators inserted to obfuscate a word.
DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
EDGE_PUNCTUATION = string.punctuation + "“”„‘’«»¿¡…"
PROXIMITY_WINDOW_WORDS = 5
BURST_WINDOW_WORDS = 50
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)


def normalize_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim punctuation and undo obfuscation (``1d10t``, ``s.c.u.m``, ``stuuupid``).

    Returns the normalized terms and a mask of the words that were obfuscated.
    """
    terms = pc.utf8_trim(pc.utf8_lower(words), EDGE_PUNCTUATION)
    is_irregular = pc.or_(
        pc.invert(pc.utf8_is_alpha(terms)),
        pc.match_substring_regex(terms, _REPEATED_LETTER_PATTERN),
    )
    is_candidate = pc.and_(is_irregular, pc.utf8_is_lower(terms))
    candidates = terms.filter(is_candidate).to_pylist()
    deobfuscated = [
        re.sub(r"([a-z])\1{2,}", r"\1", term.translate(DEOBFUSCATION_TABLE))
        for term in candidates
    ]
    normalized = pc.replace_with_mask(
        terms, is_candidate, pa.array(deobfuscated, terms.type)
    )
    return normalized, as_numpy(
        pc.and_(pc.not_equal(normalized, terms), pc.utf8_is_alpha(normalized))
    )


def measure_texts(texts: pa.Array, lexicons: Sequence[pa.Array]) -> np.ndarray:
    """Return a feature matrix with one row per text.

    The columns are the count, density, distinct count and largest burst of each lexicon's hits, followed by eight
    style features. Second-person proximity and obfuscated hits use the first lexicon. An empty text is all zeros.
    """
    words = TokenizedWords(texts)
    n_words = np.maximum(words.counts, 1)
    terms, is_obfuscated = normalize_terms(words.distinct)
    lexicon_masks = [as_numpy(pc.is_in(terms, lexicon)) for lexicon in lexicons]
    # Leave a gap between the word positions of consecutive texts so that no window spans two texts.
    positions = (
        np.arange(len(words.code)) + words.text.astype(np.int64) * BURST_WINDOW_WORDS
    )
    lexicon_features = []
    for in_lexicon in lexicon_masks:
        hits = np.flatnonzero(in_lexicon[words.code])
        text_indices = words.text[hits]
        hit_positions = positions[hits]
        hit_counts = np.bincount(text_indices, minlength=len(texts))
        distinct_hit_texts = (
            np.unique(text_indices.astype(np.int64) << 32 | words.code[hits]) >> 32
        )
        max_burst = np.zeros(len(texts))
        np.maximum.at(
            max_burst,
            text_indices,
            np.searchsorted(hit_positions, hit_positions + BURST_WINDOW_WORDS)
            - np.arange(len(hit_positions)),
        )
        lexicon_features += [
            hit_counts,
            hit_counts / n_words,
            np.bincount(distinct_hit_texts, minlength=len(texts)),
            max_burst,
        ]

    is_second_person = as_numpy(pc.is_in(terms, pa.array(SECOND_PERSON)))
    hits = np.flatnonzero(lexicon_masks[0][words.code])
    pronoun_positions = positions[is_second_person[words.code]]
    is_near_pronoun = np.searchsorted(
        pronoun_positions, positions[hits] + PROXIMITY_WINDOW_WORDS, "right"
    ) > np.searchsorted(pronoun_positions, positions[hits] - PROXIMITY_WINDOW_WORDS)
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.distinct), pc.greater(pc.utf8_length(terms), 1)
    )
    style_features = [
        np.bincount(words.text[hits], is_near_pronoun, minlength=len(texts)),
        words.total(is_second_person) / n_words,
        words.total(is_all_caps) / n_words,
        words.total(pc.count_substring(words.distinct, "!")) / n_words,
        words.total(pc.match_substring_regex(words.distinct, r"[!?]{2}")) / n_words,
        words.total(is_obfuscated) / n_words,
        words.total(is_obfuscated & lexicon_masks[0]),
        np.log(n_words),
    ]
    return np.column_stack(lexicon_features + style_features).astype(np.float64)


def terms_in_context(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode ``text`` into one row per distinct term, with a hash of its first context and the other columns."""
    words = TokenizedWords(batch["text"])
    terms = normalize_terms(words.distinct)[0].dictionary_encode()
    term_codes = as_numpy(terms.indices)[words.code]
    _, first_indices = np.unique(
        words.text.astype(np.int64) << 32 | term_codes, return_index=True
    )
    rows = batch.drop_columns("text").take(words.text[first_indices])
    rows = rows.append_column("term", terms.dictionary.take(term_codes[first_indices]))
    return rows.append_column(
        "context", pa.array(words.window_hashes(3)[first_indices])
    )
