-- The number of offers per mask and first rule that applies to them.
-- uses: keyed_offers, list_keys, goods, corridors
with ranked as (
    select
        *,
        min(price) over (partition by code, id1, id2, dateprice, mask, lvl > 1) as lowest
    from keyed_offers
),
classed as (
    select mask, case
        when lvl < 1 then 'low_level'
        when lvl > 1 and exists (
            from offers best
            where best.lvl = 1 and best.code = o.code and best.id1 = o.id1 and best.id2 = o.id2
                and best.dateprice = o.dateprice
        ) then 'hidden'
        when lvl > 1 and lowest < price then 'outbid'
        when not exists (from list_keys l where l.seller = o.seller) then 'no_list'
        when not exists (from goods g where g.code = o.padded_code) then 'no_product'
        when ifnull(price, 0) <= 0 then 'no_price'
        when not exists (
            from goods g
            left join corridors c using (id)
            where g.code = o.padded_code and ifnull(o.price between c.low and c.high, true)
        ) then 'implausible'
        else 'accepted'
    end as outcome
    from ranked o
)
select mask, outcome, count(*) as offers from classed group by all
