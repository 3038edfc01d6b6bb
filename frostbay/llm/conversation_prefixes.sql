WITH talks AS ${listed_turns}
SELECT * FROM ${prefix_report}
