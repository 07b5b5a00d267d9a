-- Exact spellings sharing a folded form (NFC, then lower case) with at least one other.
WITH c AS (
  SELECT h AS spelling, count(*) AS mentions
  FROM (SELECT unnest(hashtags) AS h FROM archive_records) WHERE h IS NOT NULL GROUP BY h
), f AS (
  SELECT lower(nfc_normalize(spelling)) AS folded, spelling, mentions FROM c
)
SELECT folded, spelling, mentions FROM f
QUALIFY count(*) OVER (PARTITION BY folded) >= 2
