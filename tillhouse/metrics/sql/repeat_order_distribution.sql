-- uses: purchases
SELECT order_count, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT count(*) AS order_count FROM purchases GROUP BY person)
GROUP BY order_count
