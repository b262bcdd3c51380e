-- Computed and recorded borrower fees up to $run_date, per market, month and kind of fee.
with both_sides as (
    select true as computed, chain, contract_address, borrower, day, interest_paid, interest_paid_usd, reserve_fee_usd, liquidation_fee_usd
    from borrower_fee_accrual
    union all select false, chain, contract_address, borrower, day, interest_paid, interest_paid_usd, reserve_fee_usd, liquidation_fee_usd
    from borrower_fees where day <= $run_date
), paid as (
    select * from both_sides unpivot include nulls (value for fee in (interest_paid, interest_paid_usd, reserve_fee_usd, liquidation_fee_usd))
)
select chain, contract_address, date_trunc('month', day)::date as month, fee,
    coalesce(sum(value) filter (computed), 0) as computed, coalesce(sum(value) filter (not computed), 0) as recorded,
    coalesce(sum(value) filter (computed), 0) - coalesce(sum(value) filter (not computed), 0) as difference,
    count(distinct borrower) filter (value > 0) - count(distinct borrower) filter (value > 0 and not computed) as only_computed,
    count(distinct borrower) filter (value > 0) - count(distinct borrower) filter (value > 0 and computed) as only_recorded
from paid group by 1, 2, 3, 4
