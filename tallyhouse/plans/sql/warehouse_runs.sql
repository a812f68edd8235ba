-- The default run times, each with the landing time from which rows are hidden from it.
SELECT *
FROM (VALUES (TIMESTAMP '2025-03-01', TIMESTAMPTZ '2025-03-01 00:00:00+00'),
             (TIMESTAMP '2025-05-01', TIMESTAMPTZ '2025-05-01 00:00:00+00'),
             (TIMESTAMP '2025-07-01', TIMESTAMPTZ 'infinity')) AS runs(run_at, sees_until)
