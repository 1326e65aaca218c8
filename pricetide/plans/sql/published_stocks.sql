-- The stock store after all offers are blended in as one run.
-- uses: stock_reports
with means as (
    select * exclude (run_at, qnt), round(avg(qnt))::bigint as mean from stock_reports group by all
)
select
    datestock, idrival, idrivalfilial, af_prodid, af_mfid,
    case
        when s.datestock is null then mean
        when mean is null then s.stock
        else (s.stock + mean) // 2
    end::int as stock
from stored_stocks s
full join means using (datestock, idrival, idrivalfilial, af_prodid, af_mfid)
