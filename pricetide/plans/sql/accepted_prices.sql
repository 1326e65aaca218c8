-- The prices that may enter the store: with each run taken alone, and with all of them taken as
-- one run, for which `run` is null.
-- uses: keyed_offers, list_keys, goods, corridors
with runs as (select *, unnest([run_at, null]) as run from keyed_offers),
preferred as (
    select *
    from runs o
    where lvl = 1 or lvl > 1 and not exists (
        select 1
        from runs best
        where best.lvl = 1 and best.run is not distinct from o.run and best.code = o.code
            and best.id1 = o.id1 and best.id2 = o.id2 and best.dateprice = o.dateprice
    )
    qualify lvl = 1
        or price = min(price) over (partition by run, code, id1, id2, dateprice, mask, lvl = 1)
)
select o.run, o.dateprice, l.kodpost, g.id as product_id, o.price, o.lvl
from preferred o
join list_keys l using (seller)
join goods g on g.code = o.padded_code
left join corridors c on c.id = g.id
where o.price > 0 and ifnull(o.price between c.low and c.high, true)
