-- The prices of goods without a cost that lie over ten median deviations from their median.
-- uses: goods
with centred as (
    select s.*, median(s.price::decimal(30, 4)) over (partition by s.product_id) as centre
    from stored_prices s
    join goods g on g.id = s.product_id
    where s.price > 0 and ifnull(g.svss, 0) = 0
),
spread as (select *, median(abs(price - centre)) over (partition by product_id) as mad from centred)
select * exclude (centre, mad), centre::double as median_price, mad::double as deviation
from spread
where mad > 0 and abs(price - centre) > 10 * mad
