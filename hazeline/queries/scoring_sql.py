"""The scoring queries in DuckDB SQL."""

from hazeline.queries.common_sql import (
    PARSED_FORMS_CTE,
    PARSED_READINGS_CTE,
    category,
    color_sql,
    render_per_column,
    message_sql,
    predict_sql,
    format_value_sql,
    training_median_fill_sql,
)
from hazeline.schema import POLLUTANT_COLUMNS, REQUIRED_POLLUTANTS

_POLLUTANT_COLUMNS_SQL = render_per_column("@", POLLUTANT_COLUMNS)

SCORED_FORMS_CTE = f"""{PARSED_FORMS_CTE}, readable as ({training_median_fill_sql("forms")} where invalid_fields = ''), scored as (
    select request_id, forms.received_at, nullif(split_part(forms.invalid_fields, ',', 1), '') as bad_field, prediction
    from forms left join ({predict_sql("readable", "request_id")}) using (request_id))"""

REQUEST_PROJECTION = (
    f"select distinct request_id, {_POLLUTANT_COLUMNS_SQL} from form_requests"
)

REQUIRED_FIELD_CHECK = f"""
select distinct request_id, concat_ws(',', {render_per_column("if(@ != '', null, '@')", REQUIRED_POLLUTANTS)}) as lacking_fields,
    lacking_fields = '' as accepted
from form_requests"""

PARSE_NUMERIC_FIELDS = f"with {PARSED_FORMS_CTE} select request_id, {_POLLUTANT_COLUMNS_SQL}, blank_count, invalid_fields from forms"

FILL_FROM_TRAINING_MEDIANS = f"""
with {PARSED_FORMS_CTE}
select request_id, {render_per_column("if(@_blank, (select median(@) from train_split), @) as @", POLLUTANT_COLUMNS)},
    blank_count as filled_count, invalid_fields
from forms"""

_FIELD_PROFILE_TEMPLATE = """
select '@' as column_name, count(*) filter (@_blank) as missing_count,
    count(*) filter (@ is null and not @_blank) as invalid_count, count(@) as number_count,
    median(@) as request_median, (select median(@) from train_split) as train_median,
    count(*) filter (@ < (select min(@) from train_split)) as below_train,
    count(*) filter (@ > (select max(@) from train_split)) as above_train
from forms"""

REQUEST_FIELD_PROFILE = f"with {PARSED_FORMS_CTE} {render_per_column(_FIELD_PROFILE_TEMPLATE, POLLUTANT_COLUMNS, ' union all ')}"

SCORE_REQUESTS = f"""
with {SCORED_FORMS_CTE}
select request_id, bad_field, prediction, {category("prediction")} as category, {color_sql("prediction")} as color,
    {message_sql("prediction")} as message
from scored"""

PREDICT_BATCH = f"""
select sample_id, aqi, prediction, aqi - prediction as residual from ({predict_sql("test_split", "sample_id")})"""

BACKFILL_MISSING_AQI = f"""
with {PARSED_READINGS_CTE}, unlabelled as (
    select *, {render_per_column("(@ is null)::int", POLLUTANT_COLUMNS, " + ")} as filled_count from timed where aqi is null
), filled as ({training_median_fill_sql("unlabelled")})
select reading_id, city, date_text, filled_count, prediction, {category("prediction")} as category
from ({predict_sql("filled", "reading_id")})"""

SEVERITY_BAND = f"""
select entry_id, {category("predicted")} as category, {color_sql("predicted")} as color, {message_sql("predicted")} as message
from prediction_log"""

FORMAT_PREDICTION = f"select entry_id, {format_value_sql('predicted')} as shown_value from prediction_log"
