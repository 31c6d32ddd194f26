SELECT if(min(age) = 1, 'INSERT', 'DELETE') AS change_action, * EXCLUDE (load_day, age)
FROM customer_snapshots
WHERE age <= 2
GROUP BY ALL
HAVING count(*) = 1
