"""The jobs stated a second time in plain SQL (DuckDB dialect) over the same tables.

Each constant computes the same result as the Spark job of the same name, written independently
(regular expressions in RE2 syntax, exact integer rounding), so the test suite can cross-check the
two. Tables are referenced by name (``raw_posts``, ``labelled_tweets``, ...).
"""

from __future__ import annotations

from vigia import lexicon as LX

WS = r"\t-\r\x{1c}-\x{1f}\x{85}\pZ"
WORD = r"\pL\pN_"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _re(s: str) -> str:
    special = set("\\.[]{}()*+?^$|-&")
    return "".join("\\" + c if c in special else c for c in s)


def _fold(term: str) -> str:
    import unicodedata

    return "".join(c for c in unicodedata.normalize("NFD", term.lower())
                   if unicodedata.category(c) != "Mn")


def _has(term_list, col: str = "padded") -> str:
    body = "|".join(_re(_fold(t)) for t in term_list)
    return f"regexp_matches({col}, {_q(' (?:' + body + ')(?:es|s)? ')})"


def _terms(term_list, col: str = "padded") -> str:
    items = ", ".join(f"CASE WHEN {_has([t], col)} THEN {_q(t)} END" for t in term_list)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _list(words) -> str:
    return "(" + ", ".join(_q(w) for w in words) + ")"


def _div_round(num: str, den: str) -> str:
    return f"(CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * ((2 * abs({num}) + ({den})) // (2 * ({den})))"


_CLEAN = (
    "trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "lower(coalesce(text, '')), " + _q(f"(?:http|www)[^{WS}]+") + ", '', 'g'), "
    + _q(f"@[{WORD}]+") + ", '', 'g'), " + _q(f"#([{WORD}]+)") + r", '\1', 'g'), "
    + _q(f"[^{WORD}{WS}]") + ", ' ', 'g'), " + _q(f"[{WS}]+") + ", ' ', 'g'))"
)

_TERRUCO = "list_concat(" + ", ".join(
    f"regexp_extract_all(padded2, {_q(' (' + p + ') ')}, 1)" for p in LX.TERRUCO_PATTERNS) + ")"

_DISCRIMINATION = "list_filter([" + ", ".join(
    f"CASE WHEN {_has(terms)} THEN {_q(name)} END" for name, terms in LX.DISCRIMINATION_CATEGORIES
) + "], lambda x: x IS NOT NULL)"

_SENTIMENT_SUM = (
    "coalesce(list_sum(list_transform(toks, lambda t, i: "
    f"(CASE WHEN t IN {_list(LX.POSITIVE_WORDS)} THEN 1 WHEN t IN {_list(LX.NEGATIVE_WORDS)} THEN -1 ELSE 0 END)"
    f" * (CASE WHEN i > 1 AND toks[i - 1] IN {_list(LX.NEGATIONS)} THEN -1 ELSE 1 END))), 0)"
)


def classified(source: str) -> str:
    """A CTE chain ``cls`` over ``source`` (a relation with a ``text`` column) adding the flat
    analysis columns."""
    return f"""
c0 AS (SELECT *, {_CLEAN} AS cleaned FROM {source}),
c1 AS (SELECT *, strip_accents(cleaned) AS folded,
              CASE WHEN cleaned = '' THEN []::VARCHAR[] ELSE string_split(cleaned, ' ') END AS toks,
              '  ' || replace(cleaned, ' ', '  ') || '  ' AS padded2 FROM c0),
c2 AS (SELECT *, ' ' || folded || ' ' AS padded FROM c1),
c3 AS (SELECT *, {_terms(LX.HATE_TERMS)} AS hate_words, {_TERRUCO} AS terruco_matches,
              len({_terms(LX.LEFT_TERMS)})::BIGINT AS left_hits,
              len({_terms(LX.RIGHT_TERMS)})::BIGINT AS right_hits,
              {_DISCRIMINATION} AS discrimination_types,
              {_SENTIMENT_SUM}::BIGINT AS s_sum, len(toks)::BIGINT AS n_tok FROM c2),
c4 AS (SELECT *, len(hate_words) > 0 AS is_hate_speech, len(terruco_matches) > 0 AS is_terruco,
              least(greatest({_div_round('s_sum * 2000', 'greatest(n_tok, 1)')}, -1000), 1000) AS s_th,
              CASE WHEN s_sum * 20 > n_tok THEN 'positivo' WHEN s_sum * 20 < -n_tok THEN 'negativo'
                   ELSE 'neutro' END AS sentiment_label,
              CASE WHEN left_hits + right_hits = 0 THEN 0
                   ELSE {_div_round('abs(left_hits - right_hits) * 1000', 'left_hits + right_hits')} END AS p_th,
              CASE WHEN left_hits + right_hits = 0 THEN 'neutro' WHEN left_hits >= right_hits THEN 'izquierda'
                   ELSE 'derecha' END AS political_label FROM c3),
cls AS (SELECT *, s_th / 1000.0 AS sentiment_score, p_th / 1000.0 AS polarization_index,
               ((4 * ((is_hate_speech::INT * 4000) + (is_terruco::INT * 3000) + greatest(0, -s_th))
                 + len(discrimination_types) * 2000) * 2 + 40) // 80 AS tox_th,
               ((((4 * ((is_hate_speech::INT * 4000) + (is_terruco::INT * 3000) + greatest(0, -s_th))
                 + len(discrimination_types) * 2000) * 2 + 40) // 80) / 1000.0) AS toxicity_score
        FROM c4)"""


_TOPIC_CHECKS = ", ".join(
    f"CASE WHEN regexp_matches(strip_accents(lower(coalesce(text, ''))), "
    f"{_q('(^|[^' + WORD + '])(?:' + '|'.join(_re(w) for w in words) + ')([^' + WORD + ']|$)')}) "
    f"THEN {_q(name)} END" for name, words in LX.TOPIC_KEYWORDS)
_TOPICS = (f"CASE WHEN len(list_filter([{_TOPIC_CHECKS}], lambda x: x IS NOT NULL)) = 0 THEN ['otros'] "
           f"ELSE list_filter([{_TOPIC_CHECKS}], lambda x: x IS NOT NULL) END")

DEDUPLICATED_POSTS = """
SELECT post_id, text, source, origin, author, timestamp, topic, kafka_partition, kafka_offset, broker_ts
FROM raw_posts WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY broker_ts, kafka_partition, kafka_offset) = 1"""

_HISTORY = f"WITH dedup AS ({DEDUPLICATED_POSTS}),{classified('dedup')}"
_POSTS = f"WITH {classified('raw_posts')}"

DETECT_HATE = f"{_POSTS} SELECT post_id, is_hate_speech, hate_words FROM cls"
DETECT_TERRUCO = f"{_POSTS} SELECT post_id, is_terruco, terruco_matches FROM cls"
SCORE_SENTIMENT = f"{_POSTS} SELECT post_id, sentiment_score::DOUBLE AS sentiment_score, sentiment_label FROM cls"
CLASSIFY_POLARIZATION = (f"{_POSTS} SELECT post_id, political_label, left_hits, right_hits, "
                         "polarization_index::DOUBLE AS polarization_index FROM cls")
CLASSIFY_DISCRIMINATION = f"{_POSTS} SELECT post_id, discrimination_types FROM cls"
SCORE_TOXICITY = (f"{_POSTS} SELECT post_id, toxicity_score::DOUBLE AS toxicity_score, "
                  "tox_th > 500 AS needs_review FROM cls")
CLEAN_POSTS = f"{_POSTS} SELECT post_id, cleaned FROM cls"
FOLD_ACCENTS = f"{_POSTS} SELECT post_id, folded FROM cls"
MATCH_HATE_TERMS = f"{_POSTS} SELECT post_id, hate_words AS matched FROM cls"
CLASSIFY_TOPICS = f"SELECT post_id, {_TOPICS} AS topics FROM raw_posts"

HISTORY_TOTALS = f"""{_HISTORY}
SELECT count(*)::BIGINT AS total_records, count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate_speech_total,
       count(*) FILTER (WHERE is_terruco)::BIGINT AS terruco_total,
       coalesce(sum(tox_th)::DOUBLE / (count(*) * 1000.0), 0.0) AS avg_toxicity_global FROM cls"""

HISTORY_BY_SOURCE = f"""{_HISTORY}
SELECT coalesce(source, 'unknown') AS source, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate_count,
       sum(tox_th)::DOUBLE / (count(*) * 1000.0) AS avg_toxicity FROM cls GROUP BY 1"""

DAILY_TREND = f"""{_HISTORY}
SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS date, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate_count,
       sum(tox_th)::DOUBLE / (count(*) * 1000.0) AS avg_toxicity FROM cls GROUP BY 1 ORDER BY 1"""

HOURLY_DISTRIBUTION = f"""{_HISTORY}
SELECT hour(timezone('UTC', broker_ts))::INTEGER AS hour, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate_count FROM cls GROUP BY 1 ORDER BY 1"""

USER_PROFILES = f"""{_HISTORY}
SELECT author, count(*)::BIGINT AS total_posts, count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate_posts,
       count(*) FILTER (WHERE is_terruco)::BIGINT AS terruco_posts,
       sum(tox_th)::DOUBLE / (count(*) * 1000.0) AS avg_toxicity, max(tox_th) / 1000.0 AS max_toxicity,
       count(DISTINCT source)::BIGINT AS platforms_used, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM cls WHERE author IS NOT NULL AND author <> '' GROUP BY author"""

USER_RISK_SCORES = f"""WITH p AS ({USER_PROFILES.replace("max(broker_ts) AS last_seen", "max(broker_ts) AS last_seen, sum(tox_th) AS tox_sum")})
SELECT ({_div_round('tox_sum * 4 + hate_posts * 3500 + terruco_posts * 2500', 'total_posts * 10')}) / 1000.0 AS risk_score,
       author, total_posts, hate_posts, terruco_posts, avg_toxicity, max_toxicity, platforms_used, first_seen, last_seen
FROM p"""

TOP_KEYWORDS = f"""{_HISTORY},
w AS (SELECT unnest(regexp_split_to_array(lower(text), '[ \\t\\n\\x0b\\f\\r]+')) AS word
      FROM cls WHERE is_hate_speech AND text IS NOT NULL),
c AS (SELECT word, count(*)::BIGINT AS count FROM w
      WHERE word <> '' AND word NOT IN {_list(LX.STOP_WORDS)} AND length(word) > 3 GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS rank, word, count FROM c
QUALIFY rank <= 50"""

COOCCURRENCE_EDGES = f"""{_HISTORY},
h AS (SELECT row_number() OVER () AS doc,
             list_filter({'[' + ', '.join(_q(t) for t in LX.GRAPH_TARGETS) + ']'},
                         lambda t: contains(lower(text), t)) AS held
      FROM cls WHERE text IS NOT NULL),
e AS (SELECT doc, unnest(held) AS w FROM h)
SELECT a.w AS word1, b.w AS word2, count(*)::BIGINT AS count
FROM e a JOIN e b ON a.doc = b.doc AND a.w < b.w GROUP BY 1, 2"""

PARTY_MENTIONS = f"""{_HISTORY}
SELECT post_id, party, sentiment_label, toxicity_score::DOUBLE AS toxicity_score
FROM cls, (VALUES {', '.join('(' + _q(n) + ', ' + '[' + ', '.join(_q(a) for a in al) + '])' for n, al in LX.PARTIES)}) AS parties(party, aliases)
WHERE text IS NOT NULL AND len(list_filter(aliases, lambda a: contains(lower(text), a))) > 0"""

PARTY_SENTIMENT = f"""WITH m AS ({PARTY_MENTIONS.replace("toxicity_score::DOUBLE AS toxicity_score", "tox_th")}),
g AS (SELECT party, count(*)::BIGINT AS total_mentions,
             count(*) FILTER (WHERE sentiment_label = 'positivo')::BIGINT AS positive,
             count(*) FILTER (WHERE sentiment_label = 'negativo')::BIGINT AS negative,
             count(*) FILTER (WHERE sentiment_label = 'neutro')::BIGINT AS neutral,
             ({_div_round('sum(tox_th) * 1000', 'count(*) * 1000')}) / 1000.0 AS avg_toxicity,
             ({_div_round("count(*) FILTER (WHERE sentiment_label = 'negativo') * 10000", 'count(*)')}) / 100.0
               AS negativity_rate FROM m GROUP BY party)
SELECT row_number() OVER (ORDER BY avg_toxicity DESC, party)::BIGINT AS rank, party, total_mentions, positive,
       negative, neutral, avg_toxicity::DOUBLE AS avg_toxicity, negativity_rate::DOUBLE AS negativity_rate FROM g"""

ROUTED_POSTS = """
SELECT post_id, source, CASE WHEN source IN ('twitter', 'mastodon') THEN 'raw-tweets' ELSE 'raw-comments' END
       AS routed_topic FROM raw_posts"""

VOLUME_BY_PROVENANCE = """
SELECT 'source' AS dimension, CASE WHEN source IS NULL OR source = '' THEN 'unknown' ELSE source END AS value,
       count(*)::BIGINT AS posts FROM raw_posts GROUP BY 2
UNION ALL
SELECT 'origin', origin, count(*)::BIGINT FROM raw_posts WHERE origin IS NOT NULL AND origin <> '' GROUP BY 2"""

RUNNING_TOTALS = f"""{_POSTS}
SELECT count(*)::BIGINT AS processed, count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate,
       count(*) FILTER (WHERE is_terruco)::BIGINT AS terruco,
       count(*) FILTER (WHERE len(discrimination_types) > 0)::BIGINT AS discrimination FROM cls"""

LABELLED_TWEETS_AS_CORPUS = """
SELECT tweet_id AS id, coalesce(text, '') AS text, coalesce(hs = '1', false) AS is_hate_speech,
       coalesce(ag = '1', false) AS is_aggressive, 'user_' || tweet_id AS author, 'twitter' AS source
FROM labelled_tweets"""

LAX_REDDIT_COMMENTS = """
SELECT c.id AS id, c.body AS text, 'reddit' AS source, coalesce(c.author, '') AS author, c.subreddit AS subreddit,
       c.score AS score
FROM (SELECT unnest(data) AS c FROM reddit_pages)
WHERE c.body IS NOT NULL AND c.body <> '' AND c.body <> '[deleted]'"""

LEXICON_GOLD_AGREEMENT = f"""WITH {classified("(SELECT coalesce(text, '') AS text, hs FROM labelled_tweets WHERE hs IN ('0', '1'))")},
k AS (SELECT count(*)::BIGINT AS rows,
             count(*) FILTER (WHERE is_hate_speech AND hs = '1')::BIGINT AS tp,
             count(*) FILTER (WHERE is_hate_speech AND hs = '0')::BIGINT AS fp,
             count(*) FILTER (WHERE NOT is_hate_speech AND hs = '1')::BIGINT AS fn,
             count(*) FILTER (WHERE NOT is_hate_speech AND hs = '0')::BIGINT AS tn FROM cls),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
                CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall FROM k)
SELECT rows, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM r"""

# Job name -> its statement in SQL.
BY_JOB: dict[str, str] = {
    "clean_posts": CLEAN_POSTS,
    "fold_accents": FOLD_ACCENTS,
    "match_terms": MATCH_HATE_TERMS,
    "detect_hate": DETECT_HATE,
    "detect_terruco": DETECT_TERRUCO,
    "score_sentiment": SCORE_SENTIMENT,
    "classify_polarization": CLASSIFY_POLARIZATION,
    "classify_discrimination": CLASSIFY_DISCRIMINATION,
    "score_toxicity": SCORE_TOXICITY,
    "classify_topics": CLASSIFY_TOPICS,
    "dedup_posts": DEDUPLICATED_POSTS,
    "history_totals": HISTORY_TOTALS,
    "history_by_source": HISTORY_BY_SOURCE,
    "daily_trend": DAILY_TREND,
    "hourly_distribution": HOURLY_DISTRIBUTION,
    "user_profiles": USER_PROFILES,
    "user_risk_scores": USER_RISK_SCORES,
    "top_keywords": TOP_KEYWORDS,
    "cooccurrence_edges": COOCCURRENCE_EDGES,
    "party_mentions": PARTY_MENTIONS,
    "party_sentiment": PARTY_SENTIMENT,
    "route_posts": ROUTED_POSTS,
    "volume_by_provenance": VOLUME_BY_PROVENANCE,
    "running_totals": RUNNING_TOTALS,
    "read_labelled_tsv": LABELLED_TWEETS_AS_CORPUS,
    "reddit_bulk_corpus_lax": LAX_REDDIT_COMMENTS,
    "lexicon_gold_agreement": LEXICON_GOLD_AGREEMENT,
}

_FLAGGED = f"""WITH {classified('raw_posts')},
fl AS (SELECT *, timezone('UTC', broker_ts) AS t, len(discrimination_types) > 0 AS is_discrimination,
              p_th > 300 AS is_political FROM cls)"""

SLIDING_TRENDS = f"""{_FLAGGED},
w AS (SELECT *, unnest(generate_series(0, 5)) AS k FROM fl),
s AS (SELECT to_timestamp((floor(epoch(t))::BIGINT // 10) * 10 - 10 * k) AS ws, * FROM w)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws) + INTERVAL 60 SECOND AS window_end,
       60::BIGINT AS window_seconds,
       count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate_count,
       count(*) FILTER (WHERE is_terruco)::BIGINT AS terruco_count,
       count(*) FILTER (WHERE is_discrimination)::BIGINT AS discrimination_count,
       count(*) FILTER (WHERE is_political)::BIGINT AS political_count,
       (count(*) FILTER (WHERE is_hate_speech) + count(*) FILTER (WHERE is_terruco)
        + count(*) FILTER (WHERE is_discrimination) + count(*) FILTER (WHERE is_political))::BIGINT AS total
FROM s GROUP BY ws"""

BURST_ALERTS = f"""{_FLAGGED},
b AS (SELECT (floor(epoch(t))::BIGINT // 30 + 1) * 30 AS end_s,
             count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate_count,
             count(*) FILTER (WHERE is_terruco)::BIGINT AS terruco_count FROM fl GROUP BY 1)
SELECT 'BURST_DETECTED' AS type, end_s * 1000 AS window_end, hate_count, terruco_count,
       hate_count + terruco_count AS total_toxic, 5::BIGINT AS threshold, 30::BIGINT AS window_seconds,
       timezone('UTC', to_timestamp(end_s)) AS detected_at
FROM b WHERE hate_count + terruco_count >= 5"""

RATES_PER_SECOND = f"""{_FLAGGED}
SELECT date_trunc('second', t) AS second_start, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate,
       count(*) FILTER (WHERE is_terruco)::BIGINT AS terruco,
       count(*) FILTER (WHERE is_discrimination)::BIGINT AS discrim,
       count(*) FILTER (WHERE is_political)::BIGINT AS political FROM fl GROUP BY 1"""

THROUGHPUT_PER_MINUTE = """
SELECT date_trunc('minute', timezone('UTC', broker_ts)) AS minute_start, count(*)::BIGINT AS posts
FROM raw_posts GROUP BY 1"""

_EVENT_TIME = ("CASE WHEN regexp_full_match(timestamp, "
               r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') "
               "THEN CAST(timestamp AS TIMESTAMPTZ) END")

SLA_ALERTS = f"""WITH l AS (SELECT post_id, broker_ts,
       CASE WHEN {_EVENT_TIME} IS NULL THEN 0
            ELSE epoch_us(broker_ts) - epoch_us({_EVENT_TIME}) END AS lat_us FROM raw_posts)
SELECT 'SLA_VIOLATION' AS type, ({_div_round('lat_us', '10')}) / 100.0 AS latency_ms, 2000::BIGINT AS sla_ms,
       post_id, timezone('UTC', broker_ts) AS timestamp
FROM l WHERE lat_us > 2000000"""

EVENT_TIME_WATERMARK = f"""
SELECT post_id, timestamp, timezone('UTC', {_EVENT_TIME}) AS event_time FROM raw_posts"""

TOPIC_COUNTS = f"""WITH t AS (SELECT unnest({_TOPICS}) AS topic FROM raw_posts),
labels AS (SELECT unnest({'[' + ', '.join(_q(n) for n in LX.DEFAULT.topic_labels) + ']'}) AS topic)
SELECT labels.topic, count(t.topic)::BIGINT AS posts FROM labels LEFT JOIN t ON labels.topic = t.topic
GROUP BY labels.topic"""

TOPIC_TOXICITY = f"""{_HISTORY},
t AS (SELECT unnest({_TOPICS}) AS topic, is_hate_speech, is_terruco, tox_th FROM cls)
SELECT topic, count(*)::BIGINT AS posts, count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate_posts,
       count(*) FILTER (WHERE is_terruco)::BIGINT AS terruco_posts,
       sum(tox_th)::DOUBLE / (count(*) * 1000.0) AS avg_toxicity FROM t GROUP BY topic"""

GOLD_LABEL_BREAKDOWN = f"""WITH dedup AS (
  SELECT post_id, text, broker_ts, metadata.gold_label AS gold_label FROM raw_posts WHERE post_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY broker_ts, kafka_partition, kafka_offset) = 1),
{classified('dedup')}
SELECT gold_label, count(*)::BIGINT AS posts, count(*) FILTER (WHERE is_hate_speech)::BIGINT AS hate_posts,
       count(*) FILTER (WHERE is_hate_speech)::DOUBLE / count(*) AS hate_share,
       sum(tox_th)::DOUBLE / (count(*) * 1000.0) AS avg_toxicity
FROM cls WHERE gold_label IS NOT NULL AND gold_label <> '' GROUP BY gold_label"""

COOCCURRENCE_NODES = f"""WITH e AS ({COOCCURRENCE_EDGES}),
ends AS (SELECT word1 AS id, count FROM e UNION ALL SELECT word2, count FROM e)
SELECT id, id AS label, sum(count)::BIGINT AS degree FROM ends GROUP BY id"""

HIGH_RISK_USERS = f"""WITH s AS ({USER_RISK_SCORES}),
r AS (SELECT rank() OVER (ORDER BY risk_score DESC)::BIGINT AS risk_rank, * FROM s)
SELECT * FROM r WHERE risk_score > 0.4 ORDER BY risk_score DESC, author LIMIT 100"""

DISTINCT_AUTHORS = """
SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS date, coalesce(source, 'unknown') AS source,
       count(*)::BIGINT AS posts, count(DISTINCT author)::BIGINT AS authors_estimate
FROM raw_posts WHERE author IS NOT NULL AND author <> '' GROUP BY 1, 2"""

DEDUP_STREAM = """
SELECT post_id, text, source, author, timestamp, topic, kafka_partition, kafka_offset, broker_ts FROM raw_posts
WHERE post_id IS NOT NULL AND post_id <> ''
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY broker_ts, kafka_partition, kafka_offset) = 1
UNION ALL
SELECT post_id, text, source, author, timestamp, topic, kafka_partition, kafka_offset, broker_ts FROM raw_posts
WHERE post_id IS NULL OR post_id = ''"""

_MANIFEST = """
m AS (SELECT *, (row_number() OVER () - 1)::BIGINT AS entry_order FROM dataset_manifest),
rows AS (SELECT m.entry_order, s.dataset, s.split, s.row_index,
                CASE WHEN m.text_column = 'text' THEN s.text ELSE s.content END AS text,
                m.source_tag AS source, CASE WHEN m.label_column = 'label' THEN s.label END AS label
         FROM seed_texts s JOIN m ON s.dataset = m.dataset AND s.split = m.split
         WHERE m.text_column IN ('text', 'content'))"""

READ_MANIFEST_DATASETS = f"WITH {_MANIFEST} SELECT * FROM rows"

_PREPARED = f"""{_MANIFEST},
c AS (SELECT entry_order, dataset, split, row_index,
             trim(regexp_replace(coalesce(text, ''), {_q(f'[{WS}]+')}, ' ', 'g')) AS text, source, label FROM rows),
p AS (SELECT entry_order, dataset, split, row_index,
             CASE WHEN length(text) > 600 THEN regexp_replace(substring(text, 1, 597), ' [^ ]*$', '') || '…'
                  ELSE text END AS text, source, label FROM c WHERE length(text) >= 12)"""

PREPARE_TEXT = f"WITH {_PREPARED} SELECT * FROM p"

_SPANISH = f"""{_PREPARED},
f AS (SELECT *, len(list_filter({'[' + ', '.join(_q(m) for m in dict.fromkeys(LX.SPANISH_MARKERS)) + ']'},
                                lambda m: contains(' ' || lower(text) || ' ', m)))::BIGINT AS es_markers,
                len(list_filter({'[' + ', '.join(_q(m) for m in dict.fromkeys(LX.ENGLISH_MARKERS)) + ']'},
                                lambda m: contains(' ' || lower(text) || ' ', m)))::BIGINT AS en_markers
      FROM p)"""

FILTER_SPANISH = f"WITH {_SPANISH} SELECT * FROM f WHERE es_markers >= 2 AND es_markers >= en_markers"

DEDUP_TEXTS = f"""WITH {_SPANISH}
SELECT entry_order, dataset, split, row_index, text, source, label, md5(lower(text)) AS text_hash
FROM f WHERE es_markers >= 2 AND es_markers >= en_markers
QUALIFY row_number() OVER (PARTITION BY md5(lower(text)) ORDER BY entry_order, row_index) = 1"""


BY_JOB.update({
    "sliding_trends": SLIDING_TRENDS,
    "burst_alerts": BURST_ALERTS,
    "rates_per_second": RATES_PER_SECOND,
    "throughput_per_minute": THROUGHPUT_PER_MINUTE,
    "sla_alerts": SLA_ALERTS,
    "event_time_watermark": EVENT_TIME_WATERMARK,
    "topic_counts": TOPIC_COUNTS,
    "topic_toxicity": TOPIC_TOXICITY,
    "gold_label_breakdown": GOLD_LABEL_BREAKDOWN,
    "cooccurrence_nodes": COOCCURRENCE_NODES,
    "high_risk_users": HIGH_RISK_USERS,
    "distinct_authors_approx": DISTINCT_AUTHORS,
    "dedup_stream": DEDUP_STREAM,
    "read_manifest_datasets": READ_MANIFEST_DATASETS,
    "prepare_text": PREPARE_TEXT,
    "filter_spanish": FILTER_SPANISH,
    "dedup_texts": DEDUP_TEXTS,
})

PARTY_TREND = f"""WITH m AS ({PARTY_MENTIONS.replace("toxicity_score::DOUBLE AS toxicity_score", "tox_th, broker_ts")})
SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS date, party, count(*)::BIGINT AS mentions,
       count(*) FILTER (WHERE sentiment_label = 'negativo')::BIGINT AS negative,
       ({_div_round("count(*) FILTER (WHERE sentiment_label = 'negativo') * 10000", 'count(*)')}) / 100.0
         AS negativity_rate,
       ({_div_round('sum(tox_th) * 1000', 'count(*) * 1000')}) / 1000.0 AS avg_toxicity
FROM m GROUP BY 1, 2"""

BY_JOB["party_trend"] = PARTY_TREND

READ_RAW_TOPICS = """
SELECT topic, kafka_partition, kafka_offset, broker_ts, msg_key, value FROM wire_messages
WHERE topic IN ('raw-tweets', 'raw-comments')"""

TOPIC_EVENTS = f"SELECT post_id, {_TOPICS} AS topics, timezone('UTC', broker_ts) AS classified_at FROM raw_posts"


def _json_text(key: str, default: str) -> str:
    path = f"'$.{key}'"
    return (f"CASE WHEN json_type(value, {path}) = 'VARCHAR' THEN json_extract_string(value, {path}) "
            f"ELSE {_q(default)} END")


PARSE_RAW_POSTS = f"""
SELECT topic, kafka_partition, kafka_offset, timezone('UTC', broker_ts) AS broker_ts,
       {_json_text('post_id', '')} AS post_id, {_json_text('text', '')} AS text,
       {_json_text('source', 'unknown')} AS source, {_json_text('origin', '')} AS origin,
       {_json_text('author', '')} AS author, {_json_text('timestamp', '')} AS timestamp,
       json_extract_string(value, '$.lang') AS lang, json_extract_string(value, '$.subreddit') AS subreddit,
       TRY_CAST(json_extract(value, '$.score') AS BIGINT) AS score,
       TRY_CAST(json_extract(value, '$.original_created_utc') AS BIGINT) AS original_created_utc
FROM wire_messages
WHERE value IS NOT NULL AND value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'"""

DETECT_PEAKS = f"""WITH t AS ({SLIDING_TRENDS}),
f AS (SELECT window_end, total, sum(total) OVER w AS s, count(*) OVER w AS n FROM t
      WINDOW w AS (ORDER BY window_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT window_end AS detected_at, total AS current_count, ({_div_round('s * 10', 'n')}) / 10.0 AS average,
       CASE WHEN s >= n THEN ({_div_round('total * n * 10', 's')}) / 10.0 ELSE total::DOUBLE END AS multiplier
FROM f WHERE total * n > 2 * s AND total > 5"""

_LATENCY = f"""l AS (SELECT post_id, broker_ts, kafka_partition, kafka_offset,
       CASE WHEN {_EVENT_TIME} IS NULL THEN 0 ELSE epoch_us(broker_ts) - epoch_us({_EVENT_TIME}) END AS lat
       FROM raw_posts)"""

LATENCY_STATS = f"""WITH {_LATENCY},
w AS (SELECT post_id, lat,
             row_number() OVER o AS processed,
             list(lat) OVER (o ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS win,
             coalesce(sum(CASE WHEN lat > 2000000 THEN 1 ELSE 0 END)
                      OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS viol
      FROM l WINDOW o AS (ORDER BY broker_ts, kafka_partition, kafka_offset))
SELECT processed::BIGINT AS processed, post_id, ({_div_round('lat', '10')}) / 100.0 AS last_latency_ms,
       ({_div_round('list_sum(win)', 'len(win) * 10')}) / 100.0 AS avg_latency_ms,
       (CASE WHEN len(win) <= 20 THEN {_div_round('lat', '10')}
             ELSE {_div_round('list_sort(win)[(95 * len(win)) // 100 + 1]', '10')} END) / 100.0 AS p95_latency_ms,
       viol::BIGINT AS sla_violations, ({_div_round('viol * 10000', 'processed')}) / 100.0 AS sla_violation_rate
FROM w"""

BURST_AUTHORS = f"""{_FLAGGED},
a AS (SELECT (floor(epoch(t))::BIGINT // 30 + 1) * 30 AS end_s, coalesce(author, '') AS author,
             sum(is_hate_speech::INT + is_terruco::INT)::BIGINT AS toxic_points
      FROM fl GROUP BY 1, 2),
b AS (SELECT *, sum(toxic_points) OVER (PARTITION BY end_s) AS total FROM a WHERE toxic_points > 0)
SELECT end_s * 1000 AS window_end, author, toxic_points, toxic_points::DOUBLE / total AS share
FROM b WHERE total >= 5"""

AUTHOR_BURST_RECURRENCE = f"""WITH ba AS ({BURST_AUTHORS}),
per AS (SELECT author, count(*)::BIGINT AS burst_windows, sum(toxic_points)::BIGINT AS toxic_points,
               max(share) AS max_share, min(window_end) AS first_window_end,
               max(window_end) AS last_window_end
        FROM ba GROUP BY author HAVING count(*) >= 2)
SELECT row_number() OVER (ORDER BY burst_windows DESC, toxic_points DESC, author)::BIGINT AS rank, *
FROM per"""

_TIMELINE = f"""{_FLAGGED},
n AS (SELECT floor(max(epoch(t)))::BIGINT + 2 AS now FROM fl),
p AS (SELECT now - 30 * 2 - 1 AS start FROM n),
r AS (SELECT floor(epoch(t))::BIGINT AS sec, is_hate_speech, is_terruco, is_discrimination, is_political FROM fl),
b AS (SELECT i FROM range(30) AS s(i)),
s AS (SELECT b.i, count(r.sec)::BIGINT AS total,
             count(r.sec) FILTER (WHERE r.is_hate_speech)::BIGINT AS hate,
             count(r.sec) FILTER (WHERE r.is_terruco)::BIGINT AS terruco,
             count(r.sec) FILTER (WHERE r.is_discrimination)::BIGINT AS discrim,
             count(r.sec) FILTER (WHERE r.is_political)::BIGINT AS political
      FROM b CROSS JOIN p LEFT JOIN r ON r.sec >= p.start + b.i * 2 AND r.sec < p.start + (b.i + 1) * 2
      GROUP BY b.i)"""

TIMELINE = f"""{_TIMELINE}
SELECT (p.start + (s.i + 1) * 2)::BIGINT AS t,
       ({_div_round('total * 10', '2')}) / 10.0 AS total, ({_div_round('hate * 10', '2')}) / 10.0 AS hate,
       ({_div_round('terruco * 10', '2')}) / 10.0 AS terruco, ({_div_round('discrim * 10', '2')}) / 10.0 AS discrim,
       ({_div_round('political * 10', '2')}) / 10.0 AS political
FROM s CROSS JOIN p"""

TIMELINE_TREND = f"""{_TIMELINE},
u AS (UNPIVOT s ON total, hate, terruco, discrim, political INTO NAME series VALUE v),
h AS (SELECT series, sum(CASE WHEN i < 15 THEN v ELSE 0 END) AS first, sum(CASE WHEN i >= 15 THEN v ELSE 0 END) AS second
      FROM u GROUP BY series),
c AS (SELECT ({_div_round('sum(' + _div_round('total * 10', '2') + ')', '30')})::BIGINT AS current FROM s WHERE i >= 27)
SELECT series, CASE WHEN first = 0 THEN (CASE WHEN second > 0 THEN 100.0 ELSE 0.0 END)
                    ELSE ({_div_round('(second - first) * 1000', 'first')}) / 10.0 END AS trend,
       current, 60::BIGINT AS window, 2::BIGINT AS bucket
FROM h CROSS JOIN c"""

REDDIT_BULK_CORPUS = f"""WITH c AS (
  SELECT p.fetched_at, p.fetch_id, u.pos, u.c FROM reddit_pages p,
         LATERAL (SELECT unnest(p.data) AS c, generate_subscripts(p.data, 1) AS pos) u),
t AS (SELECT *, trim(regexp_replace(coalesce(c.body, ''), {_q(f'[{WS}]+')}, ' ', 'g')) AS text FROM c),
f AS (SELECT *, len(list_filter({'[' + ', '.join(_q(m) for m in dict.fromkeys(LX.SPANISH_MARKERS)) + ']'},
                                lambda m: contains(' ' || lower(text) || ' ', m))) AS es,
                len(list_filter({'[' + ', '.join(_q(m) for m in dict.fromkeys(LX.ENGLISH_MARKERS)) + ']'},
                                lambda m: contains(' ' || lower(text) || ' ', m))) AS en
      FROM t WHERE length(text) >= 15 AND text <> '[deleted]'),
k AS (SELECT * FROM f WHERE es >= 2 AND es >= en
      QUALIFY row_number() OVER (PARTITION BY md5(lower(text)) ORDER BY fetched_at, fetch_id, pos) = 1)
SELECT 'reddit_' || CASE WHEN c.id IS NOT NULL AND c.id <> '' THEN c.id ELSE substring(md5(lower(text)), 1, 10) END
         AS id, text, 'reddit' AS source, coalesce(c.author, 'unknown') AS author, 'reddit/pullpush' AS origin,
       '' AS label, c.subreddit AS subreddit
FROM k"""

BY_JOB.update({
    "read_raw_topics": READ_RAW_TOPICS,
    "topic_events": TOPIC_EVENTS,
    "parse_raw_posts": PARSE_RAW_POSTS,
    "detect_peaks": DETECT_PEAKS,
    "latency_stats": LATENCY_STATS,
    "burst_authors": BURST_AUTHORS,
    "author_burst_recurrence": AUTHOR_BURST_RECURRENCE,
    "timeline": TIMELINE,
    "timeline_trend": TIMELINE_TREND,
    "reddit_bulk_corpus": REDDIT_BULK_CORPUS,
})

TERM_GRAPH_COMPONENTS = f"""WITH RECURSIVE e AS ({COOCCURRENCE_EDGES}),
u AS (SELECT word1 AS a, word2 AS b FROM e UNION SELECT word2, word1 FROM e),
r(id, reach) AS (SELECT DISTINCT a, a FROM u UNION SELECT r.id, u.b FROM r JOIN u ON r.reach = u.a),
c AS (SELECT id, min(reach) AS component FROM r GROUP BY id)
SELECT id, component, count(*) OVER (PARTITION BY component)::BIGINT AS size FROM c"""

LIVE_FEED = f"""{_FLAGGED}
SELECT row_number() OVER (ORDER BY broker_ts DESC)::BIGINT AS rank, substring(coalesce(text, ''), 1, 100) AS text,
       toxicity_score::DOUBLE AS toxicity, discrimination_types AS types, is_terruco, source, origin,
       t AS processed_at
FROM fl WHERE is_hate_speech OR is_terruco QUALIFY rank <= 100"""

RECENT_BY_TOPIC = f"""WITH t AS (SELECT unnest({_TOPICS}) AS topic, substring(coalesce(text, ''), 1, 80) AS text,
                          coalesce(source, '') AS source, timezone('UTC', broker_ts) AS timestamp FROM raw_posts)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY timestamp DESC)::BIGINT AS rank, text, source,
       timestamp FROM t QUALIFY rank <= 20"""

BY_JOB.update({
    "term_graph_components": TERM_GRAPH_COMPONENTS,
    "live_feed": LIVE_FEED,
    "recent_by_topic": RECENT_BY_TOPIC,
})
