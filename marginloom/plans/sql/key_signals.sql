-- uses: analyst_answers
SELECT COLUMNS(lambda name: NOT starts_with(name, 'best_'))
FROM analyst_answers
