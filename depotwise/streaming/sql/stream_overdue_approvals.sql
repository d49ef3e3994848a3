-- uses: first_approvals
SELECT item_key, assessed, assessed + INTERVAL 30 DAYS AS deadline, approved
FROM first_approvals
WHERE deadline < TIMESTAMP '2023-03-01 00:30:00' AND (approved IS NULL OR approved > deadline)
