-- Games as numbers, with opponents coded by the training levels.
WITH levels AS (
    SELECT opponent, row_number() OVER (ORDER BY opponent)::INT AS opponent_code
    FROM games
    WHERE split = 'train' AND opponent IS NOT NULL
    GROUP BY opponent
)
SELECT game_id, split, opponent_code, opp_rank, at_home::INT AS at_home,
    expert1_pred_win::INT AS expert1_pred_win, expert2_pred_win::INT AS expert2_pred_win, won::INT AS won,
    opponent_code IS NOT NULL AND opp_rank IS NOT NULL AND at_home IS NOT NULL
        AND expert1_pred_win IS NOT NULL AND expert2_pred_win IS NOT NULL AS complete
FROM games LEFT JOIN levels USING (opponent)
