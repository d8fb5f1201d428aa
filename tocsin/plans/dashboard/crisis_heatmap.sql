SELECT *
FROM (
    SELECT crisis_type, strftime(event_time, 'h%H') AS hour
    FROM @posts
    WHERE is_crisis AND event_time BETWEEN '2024-01-19 12:30:45' AND '2024-01-20 12:30:45'
)
PIVOT (count(*) FOR hour IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'))
