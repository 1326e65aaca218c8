-- The stock store after the runs are blended in one after the other.
-- uses: stock_reports
with steps as (
    select * exclude (qnt), round(avg(qnt))::bigint as stock from stock_reports group by all
    union all by name
    from stored_stocks
)
select
    datestock, idrival, idrivalfilial, af_prodid, af_mfid,
    list_reduce(
        list(stock order by run_at nulls first), lambda held, mean: (held + mean) // 2
    )::int as stock,
    count(run_at) as runs
from steps
group by datestock, idrival, idrivalfilial, af_prodid, af_mfid
