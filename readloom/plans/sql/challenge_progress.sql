SELECT challenge_id, user_id, books_read FROM (${_enrollment_counts}) WHERE books_read > 0
