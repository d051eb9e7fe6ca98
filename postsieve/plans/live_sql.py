"""DuckDB batch SQL equivalents of the live jobs, used to cross-check their results."""

from postsieve.plans.rules_sql import (
    CONTACT_PATTERN_SQL,
    IP_REPUTATION_FIT_SQL,
    RELAY_SQL,
)

_MESSAGES_SQL = f"""(
    SELECT DISTINCT *, {RELAY_SQL} AS relay, regexp_matches(coalesce(text, ''), {CONTACT_PATTERN_SQL}) AS has_contact FROM mail_feed
)"""
_REPORTS_SQL = """(
    SELECT DISTINCT report_id, message_id, reported_at, label = '1' AS is_spam
    FROM user_reports WHERE label IN ('0', '1')
)"""

MERGE_REPORT_LABELS_SQL = f"""
SELECT message_id, text, is_spam::INT AS label, report_id, make_timestamp(epoch_us(reported_at)) AS reported_at,
       count(*) OVER same AS reports, min(is_spam) OVER same <> max(is_spam) OVER same AS disputed
FROM {_REPORTS_SQL} AS valid JOIN {_MESSAGES_SQL} USING (message_id)
WINDOW same AS (PARTITION BY message_id)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY valid.reported_at DESC, report_id DESC) = 1
"""

HOURLY_RULE_HITS_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(coalesce(sent_at, received_at)))) AS hour_start,
       count(*) AS messages, count(*) FILTER (has_contact) AS contact_hits,
       count(*) FILTER (label = 1) AS spam_relay_hits,
       count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS late_messages
FROM {_MESSAGES_SQL} LEFT JOIN ({IP_REPUTATION_FIT_SQL}) USING (relay)
GROUP BY hour_start
"""

RELAY_BURSTS_SQL = f"""
WITH marked AS (
    SELECT relay, has_contact, make_timestamp(epoch_us(sent_at)) AS sent,
           coalesce(sent > lag(sent) OVER (PARTITION BY relay ORDER BY sent) + INTERVAL 30 MINUTE, true) AS opens
    FROM {_MESSAGES_SQL} WHERE relay IS NOT NULL AND sent_at IS NOT NULL
)
SELECT relay, min(sent) AS first_sent, max(sent) AS last_sent, count(*) AS messages,
       count(*) FILTER (has_contact) AS contact_hits
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY relay ORDER BY sent) AS burst FROM marked)
GROUP BY relay, burst
"""

REPORTED_REPUTATION_SQL = f"""
SELECT relay, last(is_spam ORDER BY valid.reported_at, report_id)::INT AS label,
       make_timestamp(epoch_us(max(valid.reported_at))) AS reported_at,
       count(*) FILTER (is_spam) AS spam_reports, count(*) FILTER (NOT is_spam) AS ham_reports
FROM {_REPORTS_SQL} AS valid JOIN {_MESSAGES_SQL} USING (message_id)
WHERE relay IS NOT NULL
GROUP BY relay
"""
