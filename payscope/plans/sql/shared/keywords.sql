-- The configured skills, ignoring case.
SELECT DISTINCT lower(keyword) AS keyword FROM skill_keywords
