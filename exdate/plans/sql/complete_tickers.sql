SELECT ticker FROM ${series_coverage} WHERE auditable
