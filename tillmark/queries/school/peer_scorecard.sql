-- uses: review_outcomes, total_xp, points_balance, friendships
WITH results AS (
    SELECT peer, count(*) FILTER (outcome = 'passed') AS passed,
           count(*) FILTER (outcome = 'failed') AS failed,
           count(*) FILTER (outcome = 'pending') AS pending
    FROM review_outcomes GROUP BY peer)
SELECT nickname AS peer, coalesce(passed, 0) AS passed_checks, coalesce(failed, 0) AS failed_checks,
       coalesce(pending, 0) AS pending_checks, coalesce(x.xp, 0) AS xp,
       rank() OVER (ORDER BY coalesce(x.xp, 0) DESC) AS xp_rank,
       coalesce(b.points_change, 0) AS points_change,
       (SELECT count(*) FROM friendships f WHERE f.peer = nickname AND friend <> nickname)
           AS friends_count,
       (SELECT count(DISTINCT visit_date)
           FROM time_tracking t WHERE t.peer = nickname AND direction = 1)
           AS campus_days
FROM peers
LEFT JOIN results r ON r.peer = nickname
LEFT JOIN total_xp x ON x.peer = nickname
LEFT JOIN points_balance b ON b.peer = nickname
