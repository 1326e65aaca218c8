-- The decreases and increases of each branch's stock of an item.
select
    idrival, idrivalfilial, af_prodid, af_mfid,
    count(*) as days_seen,
    count(*) filter (stock = 0) as zero_days,
    ifnull(sum(-change) filter (change < 0), 0)::bigint as units_out,
    ifnull(sum(change) filter (change > 0), 0)::bigint as units_in,
    count(*) filter (change > 0) as restocks,
    last(stock order by datestock) as last_stock
from (
    select *, stock::bigint - lag(stock) over (
        partition by idrival, idrivalfilial, af_prodid, af_mfid order by datestock
    ) as change
    from stored_stocks
    where stock is not null
)
group by all
