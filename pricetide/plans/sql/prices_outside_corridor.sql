-- The stored prices that the corridor refuses at the current costs.
-- uses: goods, corridors
select
    s.*,
    c.svss,
    c.tier,
    if(s.price < c.low, 'below', 'above') as side,
    s.price::double / c.svss::double * 100 - 100 as markup
from stored_prices s
join goods g on g.id = s.product_id
join corridors c on c.id = g.id
where s.price > 0 and c.svss > 0 and s.price not between c.low and c.high
