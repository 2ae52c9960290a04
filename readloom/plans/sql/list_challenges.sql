SELECT challenge_id, goal, end_date FROM challenges
