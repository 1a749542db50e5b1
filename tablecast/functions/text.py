"""Text analysis as SQL expressions.

Every function takes and returns SQL strings, so the DataFrame operators and the registered SQL
functions share one implementation. The expressions are evaluated per row, need no shuffle, and run
in O(n) time in the text length (O(n log n) for summaries).

A word is a maximal run of Unicode letters and numbers, lowercased for comparison but not normalised.
``entries`` is a word list stored as an array of small maps (hash buckets); see
:mod:`tablecast.operators.word_lists`.
"""

from __future__ import annotations

from collections.abc import Sequence

from tablecast.functions.literals import let_sql

# Negation words, which flip the sentiment polarity of the next word.
NEGATIONS = ("not", "no", "never")

# A sum of weights s is normalised to s / sqrt(s * s + SENTIMENT_SCALE) (Hutto and Gilbert, 2014).
SENTIMENT_SCALE = 15

WORD_CHARACTER = r"[\p{L}\p{N}]"
_NON_WORD_CHARACTER = r"[^\p{L}\p{N}]"
_SENTENCE_BREAK = r"\n|(?<=[.!?]) "
_NEXT_WORD_PATTERN = rf"\G{_NON_WORD_CHARACTER}*+{WORD_CHARACTER}+"
_SENTENCE_END_LOOKBEHIND = r"(?<=\n|[.!?] )"

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

# Scores that differ by less than this are treated as tied.
_SCORE_TOLERANCE = 1e-9

# Up to this many words, pairwise comparison is faster than sorting.
_MAX_PAIRWISE_WORDS = 200


def words_sql(text: str) -> str:
    """Tokenise a text into lowercase words, preserving their order."""
    # Tokenise first, because lowercasing can add combining marks that would split a word.
    return f"transform(regexp_extract_all({text}, r'{WORD_CHARACTER}+', 0), _raw -> lower(_raw))"


def sentences_sql(text: str) -> str:
    """Split a text at line feeds and at spaces after ``.!?``, dropping sentences with no words."""
    segments = f"transform(split({text}, r'{_SENTENCE_BREAK}'), _piece -> trim(_piece))"
    return f"filter({segments}, _piece -> _piece RLIKE r'{WORD_CHARACTER}')"


def translation(text: str, entries: str) -> str:
    """Replace words found in ``entries``; return a struct of ``text`` and a ``replaced`` count."""
    tokens = (
        f"regexp_extract_all({text}, r'{WORD_CHARACTER}+|{_NON_WORD_CHARACTER}+', 0)"
    )
    translated = let_sql(
        _tokens=tokens,
        _found=f"transform({_lowercase_sql('_tokens')}, _word -> {_hash_lookup_sql(entries, '_word')})",
        result="""named_struct(
            'text', array_join(zip_with(_found, _tokens, (_new, _old) -> coalesce(_new, _old)), ''),
            'replaced', bigint(size(filter(_found, _new -> _new IS NOT NULL)))
        )""",
    )
    return f"""CASE
        WHEN {text} IS NULL THEN NULL
        WHEN {entries} IS NULL THEN named_struct('text', {text}, 'replaced', 0L)
        ELSE {translated}
    END"""


def sentiment(text: str, entries: str) -> str:
    """Return a struct of the sentiment ``score`` (-1 to 1) and the ``matched`` word count."""
    sign = f"if(get(_words, _at - 1) IN {NEGATIONS}, -1, 1)"
    weights = f"transform(_words, (_word, _at) -> {_hash_lookup_sql(entries, '_word')} * {sign})"
    return let_sql(
        _words=words_sql(text),
        _weights=f"filter({weights}, _weight -> _weight IS NOT NULL)",
        _sum="aggregate(_weights, 0D, (_total, _weight) -> _total + _weight)",
        result=f"""named_struct(
            'score', _sum / sqrt(_sum * _sum + {SENTIMENT_SCALE}),
            'matched', bigint(array_size(_weights))
        )""",
    )


def summary_sql(text: str, max_sentences: int) -> str:
    """Build an extractive summary from the top ``max_sentences`` sentences.

    Returns a struct of the summary ``text`` and the input's ``sentence_count``. Each sentence is
    scored by the mean frequency of its words in the whole text (after Luhn, 1958). Ties go to the
    earlier sentence, and the selected sentences keep their original order.
    """
    top_sentences = let_sql(
        _lines=f"transform(_sentences, _sentence -> {words_sql('_sentence')})",
        _all="flatten(_lines)",
        _totals=f"if(size(_all) <= {_MAX_PAIRWISE_WORDS}, {_pairwise_frequency_sums_sql()}, {_sorted_frequency_sums_sql()})",
        _ranked="""sort_array(transform(_totals, (_total, _number) ->
            named_struct('cost', -_total / size(_lines[_number]), 'number', _number)
        ))""",
        result=f"transform(sort_array(slice(_ranked.number, 1, {max_sentences})), _at -> _sentences[_at])",
    )
    return let_sql(
        _sentences=sentences_sql(text),
        result=f"""named_struct(
            'text', array_join(if(array_size(_sentences) > {max_sentences}, {top_sentences}, _sentences), ' '),
            'sentence_count', array_size(_sentences)
        )""",
    )


def passages_sql(text: str) -> str:
    """Split a text into sentences, each a struct of ``text`` and ``words``."""
    passage = f"named_struct('text', _sentence, 'words', {words_sql('_sentence')})"
    return f"transform({sentences_sql(text)}, _sentence -> {passage})"


def question_words_sql(question: str) -> str:
    """Return the distinct words of a question."""
    return f"array_distinct({words_sql(question)})"


def answer(candidates: str, query_terms: str) -> str:
    """Select the first candidate passage that contains the most query terms.

    ``candidates`` comes from :func:`passages_sql` and ``query_terms`` from
    :func:`question_words_sql`. Both are referenced repeatedly, so they should be columns.

    Returns a struct of the passage ``text`` and its ``score`` (the fraction of query terms it
    contains), or null if no passage matches.
    """
    return let_sql(
        _overlaps=f"transform({candidates}, _one -> size(array_intersect({query_terms}, _one.words)))",
        _best="array_max(_overlaps)",
        result=f"""if(_best > 0, named_struct(
            'text', {candidates}[int(array_position(_overlaps, _best)) - 1].text,
            'score', _best / size({query_terms})
        ), NULL)""",
    )


def answer_in_text_sql(text: str, question: str) -> str:
    """Tokenise a raw text and question, then apply :func:`answer`."""
    return let_sql(
        _candidates=passages_sql(text),
        _asked=question_words_sql(question),
        result=answer("_candidates", "_asked"),
    )


def sentence_segments_sql(text: str) -> str:
    """Split a text after each sentence, losslessly, into structs of ``text`` and ``words``."""
    segment = f"named_struct('text', _piece, 'words', {words_sql('_piece')})"
    return (
        f"transform(split({text}, r'{_SENTENCE_END_LOOKBEHIND}'), _piece -> {segment})"
    )


def weighted_words_sql(question: str, entries: str, unlisted: str) -> str:
    """Return the distinct question words as structs of ``word`` and ``weight``.

    ``unlisted`` is the default weight for words missing from ``entries``.
    """
    weight = f"coalesce({_hash_lookup_sql(entries, '_word')}, {unlisted})"
    weighted_word = f"named_struct('word', _word, 'weight', {weight})"
    return f"transform({question_words_sql(question)}, _word -> {weighted_word})"


def answer_span_sql(
    candidates: str, query_terms: str, mean_length: float, context_words: int
) -> str:
    """Extract the span of ``candidates`` that best matches the weighted ``query_terms``.

    Selects the first sentence with the highest BM25 score, finds the first shortest span covering
    all query terms in that sentence, and extends it by ``context_words`` words on each side.

    ``candidates`` comes from :func:`sentence_segments_sql` and ``query_terms`` from
    :func:`weighted_words_sql`. Both should be columns.

    Returns a struct of ``answer``, ``answer_start``, ``answer_end`` and ``score``, or null if no
    term matches. Offsets are zero-based code point positions, with the end exclusive.
    """
    relative_length = f"size(_one.words) / {mean_length!r}D"
    length_norm = f"{_BM25_K1}D * ({1 - _BM25_B}D + {_BM25_B}D * {relative_length})"
    term_frequency = "size(_one.words) - size(array_remove(_one.words, _term.word))"
    term_score = (
        f"_term.weight * {_BM25_K1 + 1}D / (1 + {length_norm} / ({term_frequency}))"
    )
    score = f"""aggregate({query_terms}, 0D, (_sum, _term) ->
        if(array_contains(_one.words, _term.word), _sum + {term_score}, _sum)
    )"""
    is_best = f"transform(_scores, _score -> _score > 0 AND _score >= _best - {_SCORE_TOLERANCE}D)"

    def end_offset_sql(word_index: str) -> str:
        return f"length(array_join(slice(_steps, 1, {word_index} + 1), ''))"

    span = let_sql(
        _number=f"int(array_position({is_best}, true)) - 1",
        _sentence=f"{candidates}[_number]",
        _before=f"length(array_join(slice({candidates}.text, 1, _number), ''))",
        _shared=f"array_intersect({query_terms}.word, _sentence.words)",
        _cover=_shortest_cover_sql("_sentence.words", "_shared"),
        _steps=f"regexp_extract_all(_sentence.text, r'{_NEXT_WORD_PATTERN}', 0)",
        _first=f"greatest(_cover.head - {context_words}, 0)",
        _start=f"{end_offset_sql('_first')} - length(regexp_substr(_steps[_first], r'{WORD_CHARACTER}+'))",
        _end=end_offset_sql(f"_cover.tail + {context_words}"),
        result="""named_struct(
            'answer', substring(_sentence.text, _start + 1, _end - _start),
            'answer_start', _before + _start, 'answer_end', _before + _end, 'score', _best
        )""",
    )
    return let_sql(
        _scores=f"transform({candidates}, _one -> {score})",
        _best="array_max(_scores)",
        result=f"if(_best > 0, {span}, NULL)",
    )


def word_ngrams_sql(text: str, lengths: Sequence[int]) -> str:
    """Return the distinct word n-grams of the given ``lengths`` as space-separated strings."""
    ngram = "array_join(transform(sequence(_at, _at + _length - 1), _next -> _words[_next]), ' ')"
    ngrams = f"transform(_words, (_word, _at) -> if(_at + _length <= size(_words), {ngram}, NULL))"
    by_length = (
        f"transform(array({', '.join(map(str, lengths or [1]))}), _length -> {ngrams})"
    )
    return let_sql(
        _words=words_sql(text),
        result=f"array_distinct(array_compact(flatten({by_length})))",
    )


def _shortest_cover_sql(words: str, terms: str) -> str:
    """Find the ``head`` and ``tail`` indices of the first shortest span containing all ``terms``.

    A single pass tracks the last position of each term in ``seen``. The shortest span ending at
    the current word starts at the minimum of those positions.
    """
    hit = f"named_struct('place', _at, 'which', array_position({terms}, _word) - 1)"
    hits = f"filter(transform({words}, (_word, _at) -> {hit}), _hit -> _hit.which >= 0)"
    update = let_sql(
        _seen="transform(_run.seen, (_old, _which) -> if(_which = _hit.which, _hit.place, _old))",
        _head="array_min(_seen)",
        result="""if(
            _head >= 0 AND _hit.place - _head < _run.tail - _run.head,
            named_struct('seen', _seen, 'head', _head, 'tail', _hit.place),
            named_struct('seen', _seen, 'head', _run.head, 'tail', _run.tail)
        )""",
    )
    initial_positions = f"array_repeat(-1, size({terms}))"
    initial_state = (
        f"named_struct('seen', {initial_positions}, 'head', 0, 'tail', size({words}))"
    )
    return f"aggregate({hits}, {initial_state}, (_run, _hit) -> {update})"


def _lowercase_sql(tokens: str) -> str:
    return f"transform({tokens}, _raw -> lower(_raw))"


def _hash_lookup_sql(entries: str, word: str) -> str:
    return f"{entries}[int(crc32(binary({word})) % size({entries}))][{word}]"


def _pairwise_frequency_sums_sql() -> str:
    """For each sentence in ``_lines``, sum the frequencies of its words in ``_all``."""
    frequency = "size(_all) - size(array_remove(_all, _word))"
    return f"transform(_lines, _line -> aggregate(_line, 0L, (_sum, _word) -> _sum + {frequency}))"


def _sorted_frequency_sums_sql() -> str:
    """Compute :func:`_pairwise_frequency_sums_sql` by sorting, which is faster for long texts."""
    return let_sql(
        _by_word="""sort_array(flatten(transform(_lines, (_line, _number) ->
            transform(_line, _word -> named_struct('key', _word, 'value', _number))
        )))""",
        _by_line=f"""sort_array(flatten(transform({_group_by_key_sql('_by_word')}, _uses ->
            transform(_uses, _use -> named_struct('key', _use.value, 'value', size(_uses)))
        )))""",
        result=f"""transform({_group_by_key_sql('_by_line')}, _uses ->
            aggregate(_uses, 0L, (_sum, _use) -> _sum + _use.value)
        )""",
    )


def _group_by_key_sql(pairs: str) -> str:
    """Group a sorted array of structs into one array per ``key``."""
    # Fetch elements by index, because each call to slice would copy the whole array.
    is_start = f"NOT (get({pairs}, _at - 1).key <=> get({pairs}, _at).key)"
    return let_sql(
        _starts=f"filter(sequence(0, size({pairs})), _at -> {is_start})",
        result=f"""transform(slice(_starts, 2, size(_starts)), (_end, _at) ->
            transform(sequence(_starts[_at], _end - 1), _member -> {pairs}[_member])
        )""",
    )
