"""Dense features for detecting abusive language. Each distinct token is processed once per batch."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonemill.llm.batches import lengths_to_offsets, positions_to_item_indices

# Common English insults and swear words. Terms in a corpus's own languages are learned from its labels.
INSULTS = (
    "bastard",
    "coward",
    "creep",
    "dumb",
    "fool",
    "freak",
    "idiot",
    "imbecile",
    "jerk",
    "liar",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "ugly",
    "useless",
    "worthless",
)
SWEAR_WORDS = (
    "ass",
    "asshole",
    "bitch",
    "bullshit",
    "crap",
    "damn",
    "dick",
    "fuck",
    "fucking",
    "piss",
    "shit",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "youre",
    "yours",
    "yourself",
    "u",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
# Leetspeak characters substituted for letters to evade word filters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = (4, 5)
STEM_MARKER = "*"
FEATURES = (
    "lexicon_density",
    "insult_density",
    "swearing_density",
    "second_person_density",
    "shouting_rate",
    "obfuscation_rate",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "lexicon_hits",
    "lexicon_strength",
    "second_person_proximity",
    "log_words",
)

_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN@$]+|[^\pL\pM\pN$]+$"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^(\pL[.*_-]){2,}\pL$"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on whitespace and return per-text token offsets, token ids and the vocabulary they index."""
    token_lists = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(texts.cast(pa.string()).fill_null(""))
    )
    encoded = pc.dictionary_encode(token_lists.flatten())
    return (
        lengths_to_offsets(token_lists.value_lengths().to_numpy()),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _deobfuscate_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalized word, obfuscation flag and punctuation count for each token."""
    lowercased = pc.utf8_lower(tokens)
    has_non_alpha = ~pc.utf8_is_alpha(tokens).to_numpy(zero_copy_only=False)
    non_alpha_tokens = lowercased.filter(has_non_alpha)
    words = pc.replace_substring_regex(non_alpha_tokens, _EDGE_PUNCTUATION_PATTERN, "")
    is_obfuscated, punctuation_counts = np.zeros((2, len(tokens)), np.int32)
    is_obfuscated[has_non_alpha] = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
    punctuation_counts[has_non_alpha] = pc.count_substring_regex(
        non_alpha_tokens, r"[\pP\pS]"
    )
    for symbol, letter in LEET_SUBSTITUTIONS.items():
        words = pc.replace_substring(words, symbol, letter)
    words = pc.replace_substring_regex(words, r"[^\pL\pM]+", "")
    return (
        pc.replace_with_mask(lowercased, has_non_alpha, words),
        is_obfuscated,
        punctuation_counts,
    )


def plain_words(texts: pa.Array) -> pa.Array:
    """Return each text's words normalized for lexicon lookup: ``ID10T!`` and ``i.d.i.o.t`` become ``idiot``."""
    offsets, token_ids, vocab = _tokenize(texts)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), _deobfuscate_tokens(vocab)[0].take(token_ids)
    )


def _abuse_pronoun_proximity(
    offsets: np.ndarray, abuse_positions: np.ndarray, pronoun_positions: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum word distance between an abusive term and a second-person pronoun.

    Texts that lack either one get 0.
    """
    proximity = np.zeros(len(offsets) - 1)
    row_indices = positions_to_item_indices(offsets, abuse_positions)
    pronoun_positions = np.concatenate(([-1], pronoun_positions, offsets[-1:]))
    next_indices = np.searchsorted(pronoun_positions, abuse_positions)
    for neighbours in (
        pronoun_positions[next_indices - 1],
        pronoun_positions[next_indices],
    ):
        in_same_text = (offsets[row_indices] <= neighbours) & (
            neighbours < offsets[row_indices + 1]
        )
        np.maximum.at(
            proximity,
            row_indices,
            in_same_text / np.maximum(np.abs(neighbours - abuse_positions), 1),
        )
    return proximity


def dense_features(texts: pa.Array, lexicon: Mapping[str, float]) -> pa.Array:
    """Compute ``FEATURES`` for each full text. ``lexicon`` maps words and stems (ending in ``*``) to strengths."""
    offsets, token_ids, vocab = _tokenize(texts)
    words, is_obfuscated, punctuation_counts = _deobfuscate_tokens(vocab)
    terms = pa.array(list(lexicon), pa.string())
    term_strengths = np.array([*lexicon.values(), 0.0])
    stems = [
        pc.utf8_replace_slice(words, length, 2**31, STEM_MARKER)
        for length in STEM_LENGTHS
    ]
    token_strengths = np.max(
        [
            term_strengths[pc.index_in(form, terms).fill_null(-1)]
            for form in (words, *stems)
        ],
        axis=0,
    )
    is_insult, is_swear_word, is_pronoun = (
        np.asarray(pc.is_in(words, pa.array(word_list)))
        for word_list in (INSULTS, SWEAR_WORDS, SECOND_PERSON)
    )
    token_lengths = pc.utf8_length(vocab).to_numpy()
    is_all_caps = np.asarray(pc.utf8_is_upper(vocab)) & (token_lengths > 1)
    is_abusive = (token_strengths > 0) | is_insult | is_swear_word

    def sum_per_text(token_values) -> np.ndarray:
        return np.add.reduceat(
            np.asarray(token_values, np.int32)[token_ids], offsets[:-1]
        )

    word_count = np.diff(offsets)
    character_count = np.maximum(sum_per_text(token_lengths), 1)
    word_flags = (
        token_strengths > 0,
        is_insult,
        is_swear_word,
        is_pronoun,
        is_all_caps,
        is_obfuscated,
    )
    char_class_counts = (
        pc.count_substring_regex(vocab, r"\p{Lu}"),
        punctuation_counts,
        pc.count_substring(vocab, "!"),
    )
    columns = [
        *(sum_per_text(values) / word_count for values in word_flags),
        *(sum_per_text(values) / character_count for values in char_class_counts),
        sum_per_text(token_strengths > 0),
        np.maximum.reduceat(token_strengths[token_ids], offsets[:-1]),
        _abuse_pronoun_proximity(
            offsets,
            np.flatnonzero(is_abusive[token_ids]),
            np.flatnonzero(is_pronoun[token_ids]),
        ),
        np.log(word_count),
    ]
    row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(row_offsets, np.column_stack(columns).ravel())
