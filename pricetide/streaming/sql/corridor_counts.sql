-- The offers below, inside and above the corridor per day and list.
-- uses: listed_offers, goods, corridors
select
    o.dateprice,
    o.kodpost,
    count(*) filter (o.price < c.low) as below,
    count(*) filter (o.price between c.low and c.high) as inside,
    count(*) filter (o.price > c.high) as above,
    count(*) filter (c.id is null) as no_cost
from listed_offers o
join goods g on g.code = o.padded_code
left join corridors c on c.id = g.id and c.svss > 0
where o.price > 0
group by all
