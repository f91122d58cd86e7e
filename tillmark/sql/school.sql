CREATE OR REPLACE TEMPORARY FUNCTION lucky_days(min_run INT)
RETURNS TABLE
COMMENT 'Days that open with at least min_run good checks in a row'
RETURN SELECT * FROM school_opening_runs WHERE run_length >= min_run;

CREATE OR REPLACE TEMPORARY FUNCTION block_completers(block STRING)
RETURNS TABLE
COMMENT 'The passed checks of the closing task of a block'
RETURN SELECT check_id, peer, check_date
FROM school_review_outcomes
JOIN (
    SELECT max(title) AS task FROM school_tasks
    WHERE startswith(title, block) AND substr(title, length(block) + 1) RLIKE '^[0-9]+_'
) USING (task)
WHERE outcome = 'passed' AND startswith(task, block);

CREATE OR REPLACE TEMPORARY FUNCTION block_overlap(block1 STRING, block2 STRING)
RETURNS TABLE
COMMENT 'Percent of peers who started only one of two blocks, both or neither'
RETURN WITH marks AS (
    SELECT nickname AS peer, true AS known, false AS one, false AS two FROM school_peers
    UNION ALL
    SELECT peer, false,
           startswith(task, block1) AND substr(task, length(block1) + 1) RLIKE '^[0-9]',
           startswith(task, block2) AND substr(task, length(block2) + 1) RLIKE '^[0-9]'
    FROM school_checks WHERE startswith(task, block1) OR startswith(task, block2)
)
SELECT int(100 * count_if(one AND NOT two) div nullifzero(count(*))) AS started_block1,
       int(100 * count_if(two AND NOT one) div nullifzero(count(*))) AS started_block2,
       int(100 * count_if(one AND two) div nullifzero(count(*))) AS started_both_blocks,
       int(100 * count_if(NOT one AND NOT two) div nullifzero(count(*))) AS didnt_start_any_block
FROM (SELECT bool_or(one) AS one, bool_or(two) AS two
      FROM marks GROUP BY peer HAVING bool_or(known));

CREATE OR REPLACE TEMPORARY FUNCTION passed_two_not_third(
    first_task STRING, second_task STRING, third_task STRING)
RETURNS TABLE
COMMENT 'Peers who passed the first two tasks but not the third, by both readings'
RETURN WITH attempts AS (
    SELECT peer, outcome, task = first_task AS one, task = second_task AS two,
           task = third_task AS three
    FROM school_review_outcomes WHERE task IN (first_task, second_task, third_task)
),
records AS (
    SELECT peer, array_compact(array(
        if(bool_or(three AND outcome = 'failed') OR NOT bool_or(three), 'code', NULL),
        if(bool_or(three AND outcome = 'passed'), NULL, 'spec'))) AS readings
    FROM attempts GROUP BY peer
    HAVING bool_or(one AND outcome = 'passed') AND bool_or(two AND outcome = 'passed')
)
SELECT explode(readings) AS reading, peer FROM records JOIN school_peers ON peer = nickname;

-- The walk goes down from the roots, so it meets each task once and never enters a cycle.
CREATE OR REPLACE TEMPORARY FUNCTION task_depth(of_task STRING DEFAULT NULL)
RETURNS TABLE
COMMENT 'How many tasks lead up to each task, or to the one named; null in or below a cycle'
RETURN WITH RECURSIVE depths(task, prev_count) MAX RECURSION LEVEL 2147483647 AS (
    SELECT own.title, 0
    FROM school_tasks own LEFT ANTI JOIN school_tasks parent ON parent.title = own.parent_task
    UNION ALL
    SELECT title, prev_count + 1 FROM depths JOIN school_tasks ON parent_task = task
)
SELECT title AS task, prev_count
FROM school_tasks LEFT JOIN (SELECT * FROM depths LIMIT ALL) ON task = title
WHERE of_task IS NULL OR title = of_task;

CREATE OR REPLACE TEMPORARY FUNCTION most_friends(peer_count INT)
RETURNS TABLE
COMMENT 'The peers with the most friends, by both readings'
RETURN SELECT * FROM (
    SELECT reading,
           row_number() OVER (PARTITION BY reading ORDER BY friends_count DESC, peer) AS place,
           peer, friends_count
    FROM school_friend_counts
) WHERE place <= peer_count;

CREATE OR REPLACE TEMPORARY FUNCTION stayed_all_day(today DATE DEFAULT $today)
RETURNS TABLE
COMMENT 'Peers who came on the day and did not step out'
RETURN SELECT peer, count(*) AS record_count
FROM school_time_tracking
WHERE visit_date = today AND peer IS NOT NULL AND direction IS NOT NULL
GROUP BY peer HAVING count(*) <= 2;

CREATE OR REPLACE TEMPORARY FUNCTION longest_presence(today DATE DEFAULT $today)
RETURNS TABLE
COMMENT 'The peer who spent the most time on campus on the day'
RETURN SELECT peer, presence_secs
FROM school_daily_presence WHERE visit_date = today AND presence_secs IS NOT NULL
ORDER BY presence_secs DESC, peer LIMIT 1;

CREATE OR REPLACE TEMPORARY FUNCTION last_arrival(today DATE DEFAULT $today)
RETURNS TABLE
COMMENT 'The peer who entered last on the day'
RETURN SELECT peer, visit_secs
FROM school_time_tracking
WHERE visit_date = today AND direction = 1 AND peer IS NOT NULL AND visit_secs IS NOT NULL
ORDER BY visit_secs DESC, peer LIMIT 1;

CREATE OR REPLACE TEMPORARY FUNCTION early_arrivers(before_time STRING, min_entries INT)
RETURNS TABLE
COMMENT 'Peers with at least min_entries entries before a time of day, given as H:mm:ss'
RETURN SELECT * FROM (
    SELECT peer, count(*) AS entry_count
    FROM school_time_tracking
    WHERE direction = 1 AND peer IS NOT NULL
      AND visit_secs < int(CAST(before_time AS INTERVAL HOUR TO SECOND))
    GROUP BY peer
) WHERE entry_count >= min_entries;

CREATE OR REPLACE TEMPORARY FUNCTION frequent_leavers(
    day_count INT, allowed_exits INT, today DATE DEFAULT $today)
RETURNS TABLE
COMMENT 'Peers with more than allowed_exits exits in the days that end today, by both readings'
RETURN WITH leavers AS (
    SELECT peer, count(*) AS exits, count(DISTINCT visit_date) AS days_present
    FROM school_time_tracking
    WHERE direction = 2 AND peer IS NOT NULL AND visit_date BETWEEN today - day_count + 1 AND today
    GROUP BY peer
)
SELECT reading, peer, exit_count
FROM leavers LATERAL VIEW stack(2, 'code', exits, 'spec', exits - days_present) AS reading, exit_count
WHERE exit_count > allowed_exits;

CREATE OR REPLACE TEMPORARY FUNCTION long_absences(away_minutes INT, today DATE DEFAULT $today)
RETURNS TABLE
COMMENT 'Peers who were away for more than away_minutes during their visit on the day before'
RETURN SELECT peer, absence_secs
FROM school_daily_absence WHERE visit_date = today - 1 AND absence_secs > away_minutes * 60L;
