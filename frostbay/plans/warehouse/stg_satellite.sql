SELECT plant_id, datetime, t2m AS temp_2m, rh2m AS rh_2m, ws10m AS wind_speed_10m,
    allsky_sfc_sw_dwn AS shortwave_radiation, t2mdew AS dew_point_2m, ps AS pressure,
    tsoil_54cm AS t_soil_54cm
FROM ${clean_weather}
