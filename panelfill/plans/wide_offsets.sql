SELECT region, period, members, cases_30, cases_40, unit_cost_30, unit_cost_40, lag(members, 1) OVER w AS members_lag1, lead(members, 1) OVER w AS members_lead1, lag(members, 2) OVER w AS members_lag2, lead(members, 2) OVER w AS members_lead2, lag(members, 3) OVER w AS members_lag3, lead(members, 3) OVER w AS members_lead3, lag(cases_30, 1) OVER w AS cases_30_lag1, lead(cases_30, 1) OVER w AS cases_30_lead1, lag(cases_30, 2) OVER w AS cases_30_lag2, lead(cases_30, 2) OVER w AS cases_30_lead2, lag(cases_30, 3) OVER w AS cases_30_lag3, lead(cases_30, 3) OVER w AS cases_30_lead3, lag(cases_40, 1) OVER w AS cases_40_lag1, lead(cases_40, 1) OVER w AS cases_40_lead1, lag(cases_40, 2) OVER w AS cases_40_lag2, lead(cases_40, 2) OVER w AS cases_40_lead2, lag(cases_40, 3) OVER w AS cases_40_lag3, lead(cases_40, 3) OVER w AS cases_40_lead3, lag(unit_cost_30, 1) OVER w AS unit_cost_30_lag1, lead(unit_cost_30, 1) OVER w AS unit_cost_30_lead1, lag(unit_cost_30, 2) OVER w AS unit_cost_30_lag2, lead(unit_cost_30, 2) OVER w AS unit_cost_30_lead2, lag(unit_cost_30, 3) OVER w AS unit_cost_30_lag3, lead(unit_cost_30, 3) OVER w AS unit_cost_30_lead3, lag(unit_cost_40, 1) OVER w AS unit_cost_40_lag1, lead(unit_cost_40, 1) OVER w AS unit_cost_40_lead1, lag(unit_cost_40, 2) OVER w AS unit_cost_40_lag2, lead(unit_cost_40, 2) OVER w AS unit_cost_40_lead2, lag(unit_cost_40, 3) OVER w AS unit_cost_40_lag3, lead(unit_cost_40, 3) OVER w AS unit_cost_40_lead3
FROM wide WINDOW w AS (PARTITION BY region ORDER BY period)
