SELECT legal_entity, counter_party, max_rating_by_counterparty FROM ${pair_figures}
