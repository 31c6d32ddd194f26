SELECT * REPLACE (timezone('America/Chicago', timezone('UTC', modified_at)) AS loaded_at)
FROM good_sales
