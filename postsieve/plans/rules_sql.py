"""DuckDB SQL equivalents of the rule queries, used to cross-check results. Expects views named after the tables."""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]*"
_OCTET_PATTERN = r"\p{Nd}{1,3}"
CONTACT_PATTERN_SQL = (
    rf"'[qQ][qQ]{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(\p{{Nd}}+)'"
)
STRICT_CONTACT_PATTERN_SQL = r"'[qQ][qQ]:\p{Nd}+'"
RELAY_SQL = rf"nullif(regexp_extract(text, '\(\[({_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN})\]\)', 1), '')"


def _labeled_relays_sql(table: str) -> str:
    return f"(SELECT mail_id, {RELAY_SQL} AS relay, (label = '1')::INT AS label FROM {table} WHERE label IN ('0', '1'))"


def _reputation_sql(table: str) -> str:
    return f"""
SELECT relay, arg_max(label, mail_id) AS label, max(mail_id) AS last_mail_id,
       count(*) FILTER (label = 1) AS spam_mails, count(*) FILTER (label = 0) AS ham_mails
FROM {_labeled_relays_sql(table)} WHERE relay IS NOT NULL GROUP BY relay
"""


CONTACT_FLAG_SQL = f"""
SELECT mail_id, regexp_matches(coalesce(text, ''), {CONTACT_PATTERN_SQL})::INT AS flag,
       regexp_matches(coalesce(text, ''), {STRICT_CONTACT_PATTERN_SQL})::INT AS strict_flag
FROM dev_mail
"""

CONTACT_RULE_FALSE_ALARMS_SQL = f"""
SELECT mail_id, regexp_extract(text, {STRICT_CONTACT_PATTERN_SQL}) AS first_match, text
FROM dev_mail WHERE label = '0' AND regexp_matches(text, {STRICT_CONTACT_PATTERN_SQL})
"""

CONTACT_RULE_PRECISION_SQL = f"""
SELECT count(*) FILTER (label = '1') AS spam_hits, count(*) AS hits, spam_hits / nullif(hits, 0) AS hit_precision
FROM dev_mail WHERE label IN ('0', '1') AND regexp_matches(text, {STRICT_CONTACT_PATTERN_SQL})
"""

CONTACT_REPUTATION_SQL = f"""
SELECT contact, arg_max(is_spam, mail_id)::INT AS label, count(*) FILTER (is_spam) AS spam_mails,
       count(*) FILTER (NOT is_spam) AS ham_mails, count(DISTINCT mailbox_id) AS mailboxes
FROM (
    SELECT DISTINCT mail_id, mailbox_id, label = '1' AS is_spam,
           unnest(regexp_extract_all(text, {CONTACT_PATTERN_SQL}, 1)) AS contact
    FROM train_mail WHERE label IN ('0', '1')
)
GROUP BY contact
"""

IP_REPUTATION_FIT_SQL = _reputation_sql("train_mail")

IP_REPUTATION_VOTE_SQL = f"""
SELECT mail_id, relay, coalesce(1 - 2 * label, 0) AS trust
FROM (SELECT mail_id, {RELAY_SQL} AS relay FROM dev_mail) LEFT JOIN ({IP_REPUTATION_FIT_SQL}) USING (relay)
"""

IP_REPUTATION_PREDICT_SQL = f"""
SELECT mail_id, relay, coalesce(label, -1) AS prediction
FROM (SELECT mail_id, {RELAY_SQL} AS relay FROM test_mail) LEFT JOIN ({IP_REPUTATION_FIT_SQL}) USING (relay)
"""

SUBNET_REPUTATION_PREDICT_SQL = f"""
WITH subnets AS (
    SELECT string_split(relay, '.')[:3] AS subnet, arg_max(label, mail_id) AS label
    FROM {_labeled_relays_sql("train_mail")} WHERE relay IS NOT NULL GROUP BY subnet
)
SELECT mail_id, mails.relay,
       CASE WHEN relays.label IS NOT NULL THEN 'relay' WHEN subnets.label IS NOT NULL THEN 'subnet'
            ELSE 'none' END AS basis,
       coalesce(relays.label, subnets.label, -1) AS prediction
FROM (SELECT mail_id, {RELAY_SQL} AS relay FROM test_mail) AS mails
LEFT JOIN ({IP_REPUTATION_FIT_SQL}) AS relays ON relays.relay = mails.relay
LEFT JOIN subnets ON subnets.subnet = string_split(mails.relay, '.')[:3]
"""

IP_RULE_PRECISION_SQL = f"""
SELECT count(*) FILTER (dev.label = known.label) AS correct, count(known.label) AS hits, count(*) AS mails,
       correct / nullif(hits, 0) AS hit_precision
FROM {_labeled_relays_sql("dev_mail")} AS dev LEFT JOIN ({IP_REPUTATION_FIT_SQL}) AS known USING (relay)
"""

IP_REPUTATION_UPSERT_SQL = f"""
SELECT relay, stored.label AS old_label, coalesce(newer.label, stored.label) AS label,
       CASE WHEN stored.label IS NULL THEN 'inserted' WHEN newer.label IS NULL THEN 'untouched'
            WHEN stored.label = newer.label THEN 'confirmed' ELSE 'flipped' END AS outcome
FROM ({IP_REPUTATION_FIT_SQL}) AS stored FULL JOIN ({_reputation_sql("raw_mail")}) AS newer USING (relay)
"""

STORED_REPUTATION_PREDICT_SQL = f"""
SELECT mail_id, relay, coalesce(label, -1) AS prediction
FROM (SELECT mail_id, {RELAY_SQL} AS relay FROM test_mail) LEFT JOIN ({IP_REPUTATION_UPSERT_SQL}) USING (relay)
"""

IP_REPUTATION_BACKTEST_SQL = f"""
SELECT mail_id, relay, label, row_number() OVER history - 1 AS earlier_mails,
       lag(label, 1, -1) OVER history AS prediction
FROM {_labeled_relays_sql("train_mail")}
WINDOW history AS (PARTITION BY coalesce(relay, mail_id::VARCHAR) ORDER BY mail_id)
"""

SPAM_RINGS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT {RELAY_SQL} AS relay, unnest(regexp_extract_all(text, {CONTACT_PATTERN_SQL}, 1)) AS contact
    FROM train_mail WHERE label = '1' AND relay IS NOT NULL
), steps AS (
    SELECT relay AS source, 'contact' AS kind, contact AS node FROM links
    UNION ALL SELECT contact, 'relay', relay FROM links
), reached AS (
    SELECT 'relay' AS kind, relay AS node, relay AS origin FROM links
    UNION SELECT steps.kind, steps.node, origin FROM reached JOIN steps ON steps.source = reached.node
)
SELECT kind, node, ring, count(*) OVER (PARTITION BY ring) AS ring_size
FROM (SELECT kind, node, min(origin) AS ring FROM reached GROUP BY kind, node)
"""
