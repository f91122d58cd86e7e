-- uses: points_balance, top_task_per_day, block_completers, most_friends, total_xp
SELECT report, row_no, peer, task, check_date, check_id, amount FROM (
    SELECT 'points_balance' AS report, row_number() OVER (ORDER BY points_change, peer) AS row_no,
           peer, points_change AS amount
    FROM points_balance
    UNION ALL BY NAME
    SELECT 'top_task_per_day' AS report, row_number() OVER (ORDER BY check_date, task) AS row_no,
           check_date, task, check_count AS amount
    FROM top_task_per_day
    UNION ALL BY NAME
    SELECT 'block_completers' AS report, *,
           row_number() OVER (ORDER BY check_date DESC NULLS LAST, check_id) AS row_no
    FROM block_completers
    UNION ALL BY NAME
    SELECT 'most_friends' AS report, row_number() OVER (ORDER BY reading, place) AS row_no,
           peer, friends_count AS amount
    FROM most_friends
    UNION ALL BY NAME
    SELECT 'total_xp' AS report, row_number() OVER (ORDER BY xp DESC, peer) AS row_no,
           peer, xp AS amount
    FROM total_xp)
