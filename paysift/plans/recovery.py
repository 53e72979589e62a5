"""Recovery jobs: resolution of flagged payments from replies, reply copy, conversation view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import recovery as rec
from paysift.plans.decisions import _DECISIONS_SQL, decisions_frame
from paysift.sources.tables import read_table


def flag_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flag_replies")


def resolution_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recovery_resolution(decisions_frame(spark, data_dir), flag_replies(spark, data_dir))


def recovery_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution of every decided payment from the first counting customer reply."""
    return resolution_frame(spark, data_dir).select(*rec.RESOLUTION_COLUMNS)


_RESOLUTION_SQL = f"""
{_DECISIONS_SQL},
rep AS (SELECT DISTINCT reply_id, TransactionID, action, reply_at, channel, language,
          CASE WHEN lower(trim(action)) IN ('confirm', 'yes', 'ya') THEN 'confirm'
               WHEN lower(trim(action)) IN ('deny', 'no', 'tidak') THEN 'deny' END AS act
        FROM flag_replies),
firsts AS (SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY reply_at, reply_id) AS rn
           FROM rep WHERE act IS NOT NULL),
res AS (
  SELECT d.TransactionID, d.status,
    CASE WHEN d.status <> 'Flag' THEN 'Not needed'
         WHEN f.act = 'confirm' THEN 'Confirmed by user'
         WHEN f.act = 'deny' THEN 'Blocked after denial; escalated to manual review'
         ELSE 'Pending user confirmation' END AS resolution_state,
    CASE WHEN d.status = 'Flag' THEN f.act END AS resolution_action,
    CASE WHEN d.status = 'Flag' THEN f.reply_at END AS resolved_at,
    CASE WHEN d.status = 'Flag' THEN f.channel END AS reply_channel,
    CASE WHEN d.status = 'Flag' THEN f.language END AS reply_language
  FROM decided d LEFT JOIN firsts f ON d.TransactionID = f.TransactionID AND f.rn = 1)"""

RECOVERY_RESOLUTION_SQL = f"""
WITH {_RESOLUTION_SQL}
SELECT TransactionID, status, resolution_state, resolution_action, resolved_at, reply_channel FROM res
"""


def confirmation_copy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Button, customer echo and system reply per payment resolved by a reply."""
    return rec.confirmation_copy(spark, resolution_frame(spark, data_dir))


CONFIRMATION_COPY_LOOKUP_SQL = f"""
WITH {_RESOLUTION_SQL},
c AS (SELECT * FROM (VALUES
  ('english', 'confirm', 'YES', 'YES, this was my payment.', 'Confirmed by user. The transaction can continue.'),
  ('bahasa_melayu', 'confirm', 'YA', 'YA, ini transaksi saya.', 'Disahkan oleh pengguna. Transaksi akan diteruskan.'),
  ('english', 'deny', 'NO', 'NO, block this payment.', 'Blocked after denial and escalated to manual review.'),
  ('bahasa_melayu', 'deny', 'TIDAK', 'TIDAK, sekat transaksi ini.', 'Transaksi disekat dan dihantar untuk semakan manual.')
  ) t(language, act, button, user_text, system_text)),
rr AS (SELECT TransactionID, resolution_action AS act,
        CASE WHEN lower(trim(reply_language)) IN ('bm', 'ms', 'bahasa', 'bahasa melayu', 'bahasa_melayu', 'malay',
                                                  'melayu') THEN 'bahasa_melayu' ELSE 'english' END AS language
      FROM res WHERE resolution_action IS NOT NULL)
SELECT rr.TransactionID, rr.language, c.button, c.user_text, c.system_text FROM rr JOIN c USING (language, act)
"""


def recent_recovery_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last six messages of each payment's recovery conversation."""
    return rec.recent_messages(read_table(spark, data_dir, "generated_messages"), flag_replies(spark, data_dir))


RECENT_RECOVERY_MESSAGES_SQL = """
WITH a AS (SELECT DISTINCT * FROM generated_messages),
u AS (SELECT DISTINCT ON (reply_id) * FROM flag_replies),
conv AS (
  SELECT TransactionID, 'assistant' AS speaker, CAST(NULL AS BIGINT) AS reply_id, generated_text AS text,
         generated_at AS "at" FROM a
  UNION ALL
  SELECT TransactionID, 'user', reply_id, action, reply_at FROM u),
k AS (SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY "at" DESC, speaker DESC,
                                   reply_id DESC NULLS LAST, text DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY TransactionID) AS n FROM conv)
SELECT TransactionID, CAST(least(n, 6) - rn + 1 AS INTEGER) AS seq, speaker, text, "at" FROM k WHERE rn <= 6
"""
