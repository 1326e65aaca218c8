-- The sellers without a price list, or without an exact match for their stock.
-- uses: keyed_offers, list_keys
with sellers as (
    select
        mask, id1, id2, seller,
        count(*) as offers,
        count(distinct code) as codes,
        max(run_at) as last_run,
        count(qnt) > 0 as has_stock
    from keyed_offers
    group by all
),
classed as (
    select mask, id1, id2, case
        when not exists (from list_keys l where l.seller = s.seller) then 'no_list'
        when has_stock and not exists (
            from feed_formats f
            where f.kodpost is not null and f.mask = s.mask and f.id1 = s.id1 and f.id2 = s.id2
        ) then 'no_stock_match'
    end as problem, s.offers, codes, last_run
    from sellers s
)
select * from classed where problem is not null
