-- uses: credit_backfill
SELECT * FROM credit_backfill WHERE fecha IN ('2025-11-30', '2025-12-31', '2026-01-31')
