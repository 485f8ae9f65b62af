SELECT region, period, members, members_30, members_40, cases_30, cases_40, unit_cost_30, unit_cost_40 FROM wide
